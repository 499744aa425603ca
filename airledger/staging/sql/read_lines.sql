-- The feed lines, marked as readable or not.
SELECT *, line NOT IN (SELECT line FROM {feed_fields} WHERE problem IS NOT NULL) AS readable
FROM {feed_lines}
