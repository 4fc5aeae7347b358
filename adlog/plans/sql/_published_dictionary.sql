update_batch AS (
  SELECT split_part(value, ':', 1) AS appid, arg_max(split_part(value, ':', 2), line_no) AS appname
  FROM app_update_lines
  WHERE position(':' IN value) > 0
  GROUP BY 1
),
published AS (
  SELECT coalesce(u.appid, d.appid) AS appid,
         CASE WHEN u.appid IS NOT NULL THEN u.appname ELSE d.appname END AS appname
  FROM dictionary d FULL OUTER JOIN update_batch u ON d.appid = u.appid
)
