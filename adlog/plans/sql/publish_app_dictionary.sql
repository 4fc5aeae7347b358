-- The dictionary with the update batch upserted.
WITH
-- @include dictionary
,
-- @include published_dictionary
SELECT appid, appname FROM published
