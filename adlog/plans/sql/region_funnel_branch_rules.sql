-- Ad funnel per province and city under the first-match branch rules.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
-- @include funnel_branch_rules
FROM bid_log
GROUP BY 1, 2
