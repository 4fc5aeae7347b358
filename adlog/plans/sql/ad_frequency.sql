-- Users per advertiser and number of impressions they saw, and how many of them clicked.
WITH
-- @include keyed_log
,
per_user AS (
  SELECT advertisersid, user_key,
         count(*) FILTER (WHERE requestmode = 2) AS frequency,
         count(*) FILTER (WHERE requestmode = 3) AS clicks
  FROM keyed
  WHERE iseffective = 1
  GROUP BY 1, 2
)
SELECT advertisersid, frequency, count(*) AS users, count(*) FILTER (WHERE clicks > 0) AS clickers
FROM per_user
WHERE frequency > 0
GROUP BY 1, 2
