WITH entries AS (
    SELECT file_date,
           unnest(if(
               bool_or(feed = 'tariff_feed' AND readable),
               ['SUBSCRIBER_FILE', 'TARIFF_PLAN_FILE', 'SUBSCRIBER_PLAN_FILE', 'CDR_FILE',
                'FULL_LOAD'],
               ['SUBSCRIBER_FILE']
           )) AS source
    FROM {line_outcomes}
    GROUP BY file_date
)
SELECT e.file_date, source,
       count(*) FILTER (kind = 'STAGED') AS record_count,
       count(*) FILTER (kind = 'REJECTED') AS error_count,
       if(error_count > 0, 'COMPLETED_WITH_ERRORS', 'SUCCESS') AS status
FROM entries AS e
LEFT JOIN {line_outcomes} AS o
    ON o.file_date = e.file_date AND source IN ('FULL_LOAD', upper(stem) || '_FILE')
GROUP BY e.file_date, source
