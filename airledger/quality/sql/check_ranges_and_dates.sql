WITH sound AS (
    SELECT line, file_date, field, if(problem IS NULL, text, NULL) AS text FROM {feed_fields}
)
SELECT rule, file_date, count(broken) AS checked, count(*) FILTER (broken) AS violations
FROM (
    SELECT field AS rule, file_date, try_cast(text AS DECIMAL(38, 18)) < 0 AS broken
    FROM sound
    WHERE field IN (SELECT field FROM {field_formats} WHERE format IN ('N', 'M'))
    UNION ALL
    SELECT ends.field, ends.file_date, ends.text < starts.text
    FROM sound AS ends
    JOIN sound AS starts ON starts.line = ends.line AND starts.field = CASE ends.field
        WHEN 'call_end_time' THEN 'call_start_time'
        WHEN 'plan_end_date' THEN 'plan_start_date'
        WHEN 'valid_to' THEN 'valid_from'
    END
)
GROUP BY rule, file_date
