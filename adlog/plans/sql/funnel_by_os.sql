-- Ad funnel per os value.
SELECT client,
-- @include funnel_standard
FROM bid_log
GROUP BY 1
