wrapped AS (
  SELECT lat, long,
         regexp_extract(body, '^renderReverse&&renderReverse\((.*)\)', 1, 's') AS inner_json
  FROM geo_responses
  WHERE starts_with(body, 'renderReverse&&renderReverse(')
),
objects AS (
  SELECT lat, long, inner_json FROM wrapped
  WHERE inner_json <> '' AND json_valid(inner_json) AND json_type(inner_json) = 'OBJECT'
),
candidates AS (
  SELECT lat, long,
         CASE WHEN json_type(inner_json, '$.result.business') = 'VARCHAR'
              THEN json_extract_string(inner_json, '$.result.business') END AS business,
         CASE WHEN json_type(inner_json, '$.pois[0].tag') = 'VARCHAR'
              THEN json_extract_string(inner_json, '$.pois[0].tag') END AS poi_tag
  FROM objects
),
areas AS (
  SELECT lat, long, max(coalesce(nullif(business, ''), nullif(poi_tag, ''))) AS area
  FROM candidates
  WHERE coalesce(nullif(business, ''), nullif(poi_tag, '')) IS NOT NULL
  GROUP BY lat, long
)
