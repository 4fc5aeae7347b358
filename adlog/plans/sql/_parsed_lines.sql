split_lines AS (
  SELECT string_split(value, ',') AS f FROM bid_log_lines
),
complete_lines AS (
  SELECT f FROM split_lines WHERE len(f) >= 85
),
parsed AS (
  SELECT
    f[25] AS provincename,
    f[26] AS cityname,
    f[14] AS appid,
    f[15] AS appname,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[9] AS INTEGER), 0) ELSE 0 END AS requestmode,
    CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[36] AS INTEGER), 0) ELSE 0 END AS processnode,
    CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[31] AS INTEGER), 0) ELSE 0 END AS iseffective,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[32] AS INTEGER), 0) ELSE 0 END AS isbilling,
    CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[40] AS INTEGER), 0) ELSE 0 END AS isbid,
    CASE WHEN regexp_full_match(f[43], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[43] AS INTEGER), 0) ELSE 0 END AS iswin,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[5] AS INTEGER), 0) ELSE 0 END AS adplatformproviderid,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[3] AS INTEGER), 0) ELSE 0 END AS adorderid,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN coalesce(TRY_CAST(f[4] AS INTEGER), 0) ELSE 0 END AS adcreativeid,
    coalesce(TRY_CAST(f[42] AS DOUBLE),
             TRY_CAST(CASE WHEN regexp_full_match(trim(f[42]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]') THEN left(trim(f[42]), -1) END AS DOUBLE),
             0.0) AS winprice,
    coalesce(TRY_CAST(f[76] AS DOUBLE),
             TRY_CAST(CASE WHEN regexp_full_match(trim(f[76]), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]') THEN left(trim(f[76]), -1) END AS DOUBLE),
             0.0) AS adpayment
  FROM complete_lines
)
