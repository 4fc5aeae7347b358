-- Non-empty coordinate pairs of the log with no saved response.
SELECT lat, long, lat || ',' || long AS location, count(*) AS events
FROM bid_log b
WHERE coalesce(lat, '') <> '' AND coalesce(long, '') <> ''
  AND NOT EXISTS (SELECT 1 FROM geo_responses g WHERE g.lat = b.lat AND g.long = b.long)
GROUP BY lat, long
