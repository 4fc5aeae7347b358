-- Each (appid, appname) with an app id, its filled name and event count.
WITH
-- @include dictionary
,
per_app AS (
  SELECT appid, coalesce(appname, '') AS appname, count(*) AS events
  FROM bid_log WHERE coalesce(appid, '') <> ''
  GROUP BY 1, 2
)
SELECT p.appid, p.appname,
       CASE WHEN p.appname <> '' THEN p.appname WHEN coalesce(d.appname, '') <> '' THEN d.appname ELSE '不明确' END AS filled_name,
       p.events
FROM per_app p LEFT JOIN dictionary d ON p.appid = d.appid
