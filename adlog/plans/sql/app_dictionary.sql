-- One name per app id, the highest line number winning.
WITH
-- @include dictionary
SELECT appid, appname FROM dictionary
