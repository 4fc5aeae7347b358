  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  CAST(0 AS BIGINT) AS valid_requests,
  CAST(0 AS BIGINT) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND ((isbid = 1 AND adorderid <> 0) OR iswin = 1)) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)) AS wins,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode IN (2, 3)) AS impressions,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS clicks,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode IN (2, 3)) AS media_impressions,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 3) AS media_clicks,
  coalesce(sum(winprice) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) / 1000.0 AS spend,
  coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1), 0) / 1000.0 AS cost
