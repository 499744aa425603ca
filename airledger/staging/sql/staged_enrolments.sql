SELECT line, file_date, subscriber_msisdn, try_cast(plan_id AS BIGINT) AS plan_id,
       try_cast(plan_start_date AS DATE) AS plan_start_date,
       try_cast(plan_end_date AS DATE) AS plan_end_date
FROM {enrolment_outcomes}
WHERE outcome = 'STAGED'
