-- Full ad funnel per app name, missing names filled from the dictionary.
WITH
-- @include dictionary
,
named AS (
  SELECT b.*,
         CASE WHEN coalesce(b.appname, '') <> '' THEN b.appname
              WHEN coalesce(d.appname, '') <> '' THEN d.appname ELSE '不明确' END AS filled
  FROM bid_log b LEFT JOIN dictionary d ON b.appid = d.appid
  WHERE coalesce(b.appid, '') <> ''
)
SELECT filled AS appname,
-- @include funnel_standard
FROM named
GROUP BY 1
