-- Region counts as written to a database table.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, count(*) AS ct
FROM bid_log
GROUP BY 1, 2
