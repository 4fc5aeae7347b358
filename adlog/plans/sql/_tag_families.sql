fam_slot_type AS (
  SELECT rid, user_key, CASE WHEN adspacetype > 9 THEN 'LC' || adspacetype ELSE 'LC0' || adspacetype END AS tag FROM keyed
),
fam_slot_name AS (
  SELECT rid, user_key, 'LN' || adspacetypename AS tag FROM keyed WHERE coalesce(adspacetypename, '') <> ''
),
fam_app AS (
  SELECT k.rid, k.user_key,
         CASE WHEN coalesce(k.appname, '') <> '' THEN 'App' || k.appname
              WHEN coalesce(d.appname, '') <> '' THEN 'App' || d.appname
              ELSE 'App未知' END AS tag
  FROM keyed k LEFT JOIN dictionary d ON coalesce(k.appid, '') = d.appid
),
fam_channel AS (
  SELECT rid, user_key, 'CN' || adplatformproviderid AS tag FROM keyed
),
fam_os AS (
  SELECT rid, user_key,
         CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag
  FROM keyed
),
fam_network AS (
  SELECT rid, user_key,
         CASE coalesce(networkmannername, '') WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
              WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag
  FROM keyed
),
fam_carrier AS (
  SELECT rid, user_key,
         CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
              WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag
  FROM keyed
),
keyword_pieces AS (
  SELECT rid, user_key, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM keyed
),
fam_keyword AS (
  SELECT DISTINCT rid, user_key, 'K' || w AS tag
  FROM keyword_pieces
  WHERE length(w) + len(regexp_extract_all(w, '[\x{10000}-\x{10FFFF}]')) BETWEEN 3 AND 8
    AND w NOT IN (SELECT word FROM stop_words)
),
fam_province AS (
  SELECT rid, user_key, 'ZP' || provincename AS tag FROM keyed WHERE coalesce(provincename, '') <> ''
),
fam_city AS (
  SELECT rid, user_key, 'ZC' || cityname AS tag FROM keyed WHERE coalesce(cityname, '') <> ''
),
fam_area AS (
  SELECT k.rid, k.user_key, a.area AS tag
  FROM keyed k JOIN areas a ON coalesce(k.lat, '') = a.lat AND coalesce(k.long, '') = a.long
),
fam_custom AS (
  SELECT rid, user_key, 'DV' || device AS tag FROM keyed WHERE coalesce(device, '') <> ''
),
all_tags AS (
  SELECT * FROM fam_slot_type UNION ALL SELECT * FROM fam_slot_name UNION ALL SELECT * FROM fam_app
  UNION ALL SELECT * FROM fam_channel UNION ALL SELECT * FROM fam_os UNION ALL SELECT * FROM fam_network
  UNION ALL SELECT * FROM fam_carrier UNION ALL SELECT * FROM fam_keyword UNION ALL SELECT * FROM fam_province
  UNION ALL SELECT * FROM fam_city UNION ALL SELECT * FROM fam_area
),
user_tag_weights AS (
  SELECT user_key, tag, count(DISTINCT rid) AS weight FROM all_tags GROUP BY user_key, tag
)
