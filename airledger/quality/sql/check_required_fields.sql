SELECT *, NOT required OR missing = 0 AS passed
FROM (
    SELECT feed, file_date, field, count(*) AS records, count(*) FILTER (text IS NULL) AS missing,
           field IN ('msisdn', 'first_name', 'last_name', 'plan_id', 'plan_name', 'monthly_fee',
                     'valid_from', 'subscriber_msisdn', 'plan_start_date', 'call_start_time')
               AS required
    FROM {feed_fields}
    GROUP BY feed, file_date, field
)
