-- Business area of each coordinate pair with a usable saved response.
WITH
-- @include areas
SELECT lat, long, area FROM areas
