-- Users who never clicked, with the mean click share of their tags.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
,
clickers AS (SELECT DISTINCT user_key FROM keyed WHERE iseffective = 1 AND requestmode = 3),
carried AS (
  SELECT user_key, tag, user_key IN (SELECT user_key FROM clickers) AS clicker FROM user_tag_weights
),
shares AS (SELECT tag, count(*) FILTER (WHERE clicker) / count(*) AS share FROM carried GROUP BY tag)
SELECT user_key, count(*) AS tags, avg(share) AS score
FROM carried JOIN shares USING (tag)
WHERE NOT clicker
GROUP BY user_key
