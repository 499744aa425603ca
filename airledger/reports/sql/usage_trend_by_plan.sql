WITH totals AS (
    SELECT plan_id, month, count(*) AS records, count(DISTINCT subscriber_msisdn) AS subscribers,
           sum(voice)::BIGINT AS voice_secs, sum(megabytes)::BIGINT AS data_mb,
           sum(messages)::BIGINT AS sms_count
    FROM {cdrs_on_plans}
    GROUP BY ALL
)
SELECT t.*, t.records / earlier.records AS growth
FROM totals AS t
LEFT JOIN totals AS earlier
    ON earlier.plan_id IS NOT DISTINCT FROM t.plan_id
   AND earlier.month = strftime((t.month || '-01')::DATE - 1, '%Y-%m')
