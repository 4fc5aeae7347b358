-- Ad funnel per channel value.
SELECT adplatformproviderid,
-- @include funnel_standard
FROM bid_log
GROUP BY 1
