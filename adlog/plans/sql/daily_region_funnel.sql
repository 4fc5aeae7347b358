-- Ad funnel per day (first 10 characters of the request date), province and city.
SELECT left(coalesce(requestdate, ''), 10) AS day,
       coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
-- @include funnel_standard
FROM bid_log
GROUP BY 1, 2, 3
