-- Ad funnel per network value.
SELECT coalesce(networkmannername, '') AS networkmannername,
-- @include funnel_standard
FROM bid_log
GROUP BY 1
