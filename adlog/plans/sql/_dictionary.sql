dictionary AS (
  SELECT split_part(value, ':', 1) AS appid, arg_max(split_part(value, ':', 2), line_no) AS appname
  FROM app_lines
  WHERE position(':' IN value) > 0
  GROUP BY 1
)
