-- Every coordinate pair of the log with its event count and area.
WITH
-- @include areas
,
pairs AS (
  SELECT coalesce(lat, '') AS lat, coalesce(long, '') AS long, count(*) AS events FROM bid_log GROUP BY 1, 2
)
SELECT p.lat, p.long, p.events, a.area FROM pairs p LEFT JOIN areas a ON p.lat = a.lat AND p.long = a.long
