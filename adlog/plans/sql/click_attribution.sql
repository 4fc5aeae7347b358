-- Each click with the latest impression of its session up to the same second.
WITH timed AS (
  SELECT sessionid, coalesce(appid, '') AS appid, requestdate, requestmode,
         CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_cast(requestdate AS TIMESTAMP) END AS t
  FROM bid_log
  WHERE iseffective = 1 AND requestmode IN (2, 3)
),
impressions AS (SELECT DISTINCT sessionid, t FROM timed WHERE requestmode = 2 AND t IS NOT NULL)
SELECT c.sessionid, c.appid, c.requestdate,
       strftime(i.t, '%Y-%m-%d %H:%M:%S') AS shown_at,
       date_diff('second', i.t, c.t) AS seconds
FROM (SELECT * FROM timed WHERE requestmode = 3) c
ASOF LEFT JOIN impressions i ON c.sessionid = i.sessionid AND c.t >= i.t
