-- Region counts from raw lines with their text form.
WITH
-- @include parsed_lines
SELECT provincename AS province, cityname AS city, count(*) AS n,
       '((' || provincename || ',' || cityname || '),' || count(*) || ')' AS line
FROM parsed GROUP BY 1, 2
