-- Events per province and city, NULL read as ''.
SELECT coalesce(provincename, '') AS province, coalesce(cityname, '') AS city, count(*) AS n
FROM bid_log
GROUP BY 1, 2
