-- Events per province and city straight from complete raw lines.
WITH
-- @include parsed_lines
SELECT provincename AS province, cityname AS city, count(*) AS n FROM parsed GROUP BY 1, 2
