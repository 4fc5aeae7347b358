-- Every event's prefixed device ids in priority order.
SELECT sessionid, requestdate,
-- @include device_ids
    AS device_ids
FROM bid_log
