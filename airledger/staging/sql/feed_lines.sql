-- The lines of all four feeds, numbered, with empty text as null.
SELECT row_number() OVER () AS line, feed, file_date, record_no,
       nullif(COLUMNS(* EXCLUDE (feed, file_date, record_no)), '') AS '\0'
FROM (
    SELECT 'subscriber_feed' AS feed, * FROM subscriber_feed
    UNION ALL BY NAME SELECT 'tariff_feed' AS feed, * FROM tariff_feed
    UNION ALL BY NAME SELECT 'plan_feed' AS feed, * FROM plan_feed
    UNION ALL BY NAME SELECT 'cdr_feed' AS feed, * FROM cdr_feed
)
