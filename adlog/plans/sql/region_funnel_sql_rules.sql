-- Ad funnel per province and city in which spend repeats cost.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
-- @include funnel_sql_rules
FROM bid_log
GROUP BY 1, 2
