-- Ad funnel per carrier value.
SELECT coalesce(ispname, '') AS ispname,
-- @include funnel_standard
FROM bid_log
GROUP BY 1
