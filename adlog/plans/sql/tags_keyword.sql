-- Per-user weights of the keyword tag family.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
SELECT user_key, tag, count(DISTINCT rid) AS weight
FROM fam_keyword
GROUP BY user_key, tag
