-- Request counts per app name from raw lines, names never filled.
WITH
-- @include parsed_lines
SELECT appname,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 3) AS ad_requests
FROM parsed
WHERE appid <> ''
GROUP BY 1
