  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 AND adplatformproviderid >= 100000) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adplatformproviderid >= 100000) AS wins,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 2) AS impressions,
  count(*) FILTER (WHERE iseffective = 1 AND requestmode = 3) AS clicks,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 2) AS media_impressions,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND requestmode = 3) AS media_clicks,
  coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adplatformproviderid >= 100000 AND adorderid > 200000 AND adcreativeid > 200000), 0) / 1000.0 AS spend,
  coalesce(sum(adpayment) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adplatformproviderid >= 100000 AND adorderid > 200000 AND adcreativeid > 200000), 0) / 1000.0 AS cost
