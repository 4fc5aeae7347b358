-- Weighted tag profile of every user over all eleven families; a tag counts once per event.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
SELECT user_key, tag, weight FROM user_tag_weights
