-- Tag profiles with the literal prefix choices of the original job kept.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log_compat
,
-- @include tag_families
,
compat_app AS (
  SELECT k.rid, k.user_key,
         CASE WHEN coalesce(k.appname, '') <> '' THEN 'App' || k.appname
              WHEN coalesce(d.appname, '') <> '' THEN 'APP' || d.appname
              ELSE 'APP未知' END AS tag
  FROM keyed k LEFT JOIN dictionary d ON coalesce(k.appid, '') = d.appid
),
compat_region AS (
  SELECT rid, user_key, 'ZP' || coalesce(provincename, '') AS tag FROM keyed
  UNION ALL
  SELECT rid, user_key, 'ZP' || coalesce(cityname, '') AS tag FROM keyed
),
compat_tags AS (
  SELECT * FROM fam_slot_type UNION ALL SELECT * FROM fam_slot_name UNION ALL SELECT * FROM compat_app
  UNION ALL SELECT * FROM fam_channel UNION ALL SELECT * FROM fam_os UNION ALL SELECT * FROM fam_network
  UNION ALL SELECT * FROM fam_carrier UNION ALL SELECT * FROM fam_keyword UNION ALL SELECT * FROM compat_region
  UNION ALL SELECT * FROM fam_area
)
SELECT user_key, tag, count(DISTINCT rid) AS weight FROM compat_tags GROUP BY user_key, tag
