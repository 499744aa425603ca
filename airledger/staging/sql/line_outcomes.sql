-- Every line of every feed with its outcome, the kind of that outcome, and its file.
SELECT *,
       CASE
           WHEN outcome = 'STAGED' THEN 'STAGED'
           WHEN outcome IN ('UNREADABLE', 'REPEAT', 'UNKNOWN_SUBSCRIBER') THEN 'DROPPED'
           ELSE 'REJECTED'
       END AS kind,
       stem || '_data_' || strftime(file_date, '%Y%m%d') || '.csv' AS file_name
FROM (
    SELECT *, 'subscriber' AS stem FROM {subscriber_outcomes}
    UNION ALL SELECT *, 'tariff_plan' FROM {tariff_outcomes}
    UNION ALL SELECT *, 'subscriber_plan' FROM {enrolment_outcomes}
    UNION ALL SELECT *, 'cdr' FROM {cdr_outcomes}
)
