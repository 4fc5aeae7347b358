-- For each app the ten apps whose users overlap most with its own.
WITH keyed AS (
  SELECT appid,
-- @include user_key
    AS user_key
  FROM bid_log
),
used AS (SELECT DISTINCT user_key, appid FROM keyed WHERE user_key IS NOT NULL AND appid <> ''),
sizes AS (SELECT appid, count(*) AS users FROM used GROUP BY appid),
pairs AS (
  SELECT a.appid, b.appid AS other_appid, count(*) AS shared_users
  FROM used a JOIN used b ON a.user_key = b.user_key AND a.appid <> b.appid
  GROUP BY a.appid, b.appid
),
scored AS (
  SELECT appid, other_appid, shared_users, shared_users / (s.users + o.users - shared_users) AS similarity
  FROM pairs JOIN sizes s USING (appid) JOIN sizes o ON o.appid = other_appid
)
SELECT appid,
  row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, shared_users DESC, other_appid)::INTEGER AS rank,
  other_appid, shared_users, similarity
FROM scored
QUALIFY rank <= 10
