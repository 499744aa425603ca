WITH used AS (
    SELECT '+27000000001' AS msisdn, coalesce(sum(voice), 0)::BIGINT AS voice_secs,
           coalesce(sum(megabytes), 0)::BIGINT AS data_mb,
           coalesce(sum(messages), 0)::BIGINT AS sms_count
    FROM {metered_cdrs}
    WHERE subscriber_msisdn = '+27000000001'
      AND call_start_time BETWEEN TIMESTAMP '2025-05-15' AND TIMESTAMP '2025-06-14'
)
SELECT subscriber_id, plan_id, DATE '2025-05-15' AS billing_period_start,
       DATE '2025-06-14' AS billing_period_end, voice_secs, data_mb, sms_count,
       ((voice_secs + 59) // 60 * call_rate_per_minute + data_mb * data_rate_per_mb
        + sms_count * sms_rate_per_message)::DECIMAL(12, 2) AS total_amount_due,
       DATE '2025-06-28' AS due_date, 'UNPAID' AS status
FROM used
JOIN subscribers USING (msisdn)
JOIN {first_enrolments} ON subscriber_msisdn = msisdn
JOIN tariff_plans USING (plan_id)
WHERE total_amount_due IS NOT NULL
