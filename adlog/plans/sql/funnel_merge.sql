-- Ad funnel per province and city, standard rules.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
-- @include funnel_standard
FROM bid_log
GROUP BY 1, 2
