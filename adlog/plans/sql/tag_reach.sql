-- Distinct users and events per tag.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
SELECT tag, count(*) AS users, sum(weight)::BIGINT AS events FROM user_tag_weights GROUP BY tag
