-- Ad funnel per province and city straight from complete raw lines.
WITH
-- @include parsed_lines
SELECT provincename, cityname,
-- @include funnel_standard
FROM parsed
GROUP BY 1, 2
