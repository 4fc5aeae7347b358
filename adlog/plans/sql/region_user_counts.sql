-- Distinct user keys per province and city, identifiable rows only.
WITH keyed AS (
  SELECT coalesce(provincename, '') AS province, coalesce(cityname, '') AS city,
-- @include user_key
    AS user_key
  FROM bid_log
)
SELECT province, city, count(DISTINCT user_key) AS users
FROM keyed WHERE user_key IS NOT NULL
GROUP BY 1, 2
