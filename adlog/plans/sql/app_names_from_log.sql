-- The published dictionary with names from the log for ids it lacks or leaves nameless.
WITH
-- @include dictionary
,
-- @include published_dictionary
,
uses AS (
  SELECT appid, appname, count(*) AS n
  FROM bid_log
  WHERE appid <> '' AND appname <> '' AND appid NOT IN (SELECT appid FROM published WHERE appname <> '')
  GROUP BY 1, 2
),
named AS (SELECT DISTINCT ON (appid) appid, appname FROM uses ORDER BY appid, n DESC, encode(appname))
SELECT coalesce(p.appid, n.appid) AS appid, coalesce(n.appname, p.appname) AS appname, n.appid IS NOT NULL AS from_log
FROM published p FULL OUTER JOIN named n ON p.appid = n.appid
