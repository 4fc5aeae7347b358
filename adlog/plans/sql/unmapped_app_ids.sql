-- App ids of the log that the dictionary lacks, with their traffic.
WITH
-- @include dictionary
SELECT appid, count(*) AS events, count(*) FILTER (WHERE coalesce(appname, '') = '') AS nameless
FROM bid_log
WHERE coalesce(appid, '') <> '' AND appid NOT IN (SELECT appid FROM dictionary)
GROUP BY appid
