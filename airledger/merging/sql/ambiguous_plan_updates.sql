SELECT *, core_rows > 0 AS blocks_merge
FROM (
    SELECT file_date, subscriber_msisdn, plan_id, plan_start_date,
           count(DISTINCT line) AS staged_records,
           count(DISTINCT coalesce(s.plan_end_date::VARCHAR, '')) AS distinct_ends,
           count(DISTINCT subscriber_plan_id) AS core_rows
    FROM {staged_enrolments} AS s
    LEFT JOIN subscriber_plans USING (subscriber_msisdn, plan_id, plan_start_date)
    GROUP BY ALL
)
WHERE staged_records > 1
