-- Region counts with the count column named pcCnt.
SELECT coalesce(provincename, '') AS province, coalesce(cityname, '') AS city, count(*) AS pcCnt
FROM bid_log
GROUP BY 1, 2
