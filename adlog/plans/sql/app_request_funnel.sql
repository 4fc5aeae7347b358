-- Request counts per app name from raw lines, names filled from the dictionary file.
WITH
-- @include dictionary
,
-- @include parsed_lines
SELECT CASE WHEN p.appname <> '' THEN p.appname WHEN coalesce(d.appname, '') <> '' THEN d.appname ELSE '不明确' END AS appname,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 3) AS ad_requests
FROM parsed p LEFT JOIN dictionary d ON p.appid = d.appid
WHERE p.appid <> ''
GROUP BY 1
