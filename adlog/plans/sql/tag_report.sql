-- One text line per user: (user,List((tag,weight), ...)), tags in code-point order.
WITH
-- @include dictionary
,
-- @include areas
,
-- @include keyed_log
,
-- @include tag_families
SELECT user_key,
       '(' || user_key || ',List(' || string_agg('(' || tag || ',' || weight || ')', ', ' ORDER BY tag) || '))' AS line
FROM user_tag_weights
GROUP BY user_key
