-- Per-user weights of the channel tag family.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
SELECT user_key, tag, count(DISTINCT rid) AS weight
FROM fam_channel
GROUP BY user_key, tag
