-- One row per line and field, with its text and what is wrong with it.
SELECT line, feed, file_date, place, field, text,
       CASE
           WHEN text IS NULL THEN
               if(field IN ('msisdn', 'subscriber_msisdn', 'plan_id'), 'MISSING', NULL)
           WHEN length(text) > try_cast(format AS INTEGER) THEN 'TOO_LONG'
           WHEN format = 'D' AND NOT regexp_full_match(text, '\d{4}-\d\d-\d\d')
             OR format = 'T' AND NOT regexp_full_match(
                    text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             OR format IN ('D', 'T') AND (try_cast(text[:10] AS DATE) IS NULL OR text LIKE '0000%')
             OR format IN ('N', 'M') AND NOT regexp_full_match(text, '[+-]?\d{1,18}(\.\d{1,18})?')
             OR format = 'M' AND abs(round(try_cast(text AS DECIMAL(38, 18)), 2)) >= 100000000
               THEN 'BAD_FORMAT'
       END AS problem
FROM (
    FROM {feed_lines} UNPIVOT INCLUDE NULLS (
        text FOR field IN (COLUMNS(* EXCLUDE (line, feed, file_date, record_no)))
    )
) JOIN {field_formats} USING (feed, field)
