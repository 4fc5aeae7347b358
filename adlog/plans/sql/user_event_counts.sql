-- Events per user key (first device id), identifiable rows only.
WITH keyed AS (
  SELECT
-- @include user_key
    AS user_key
  FROM bid_log
)
SELECT user_key, count(*) AS events FROM keyed WHERE user_key IS NOT NULL GROUP BY user_key
