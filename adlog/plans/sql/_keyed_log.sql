keyed_all AS (
  SELECT row_number() OVER () AS rid, *,
-- @include user_key
    AS user_key
  FROM bid_log
),
keyed AS (SELECT * FROM keyed_all WHERE user_key IS NOT NULL)
