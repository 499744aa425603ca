SELECT subscriber_msisdn, month, call_type, allowance, cdr_id, call_start_time AS exceeded_at,
       month_total::BIGINT AS month_total
FROM (
    SELECT subscriber_msisdn, month, call_type, cdr_id, call_start_time,
           CASE call_type
               WHEN 'VOICE' THEN 60 * voice_limit_minutes
               WHEN 'DATA' THEN data_limit_mb
               WHEN 'SMS' THEN sms_limit
           END AS allowance,
           sum(voice + megabytes + messages) OVER (meter ORDER BY call_start_time, cdr_id) AS used,
           sum(voice + megabytes + messages) OVER meter AS month_total
    FROM {metered_cdrs}
    JOIN {first_enrolments} USING (subscriber_msisdn)
    JOIN tariff_plans USING (plan_id)
    WINDOW meter AS (PARTITION BY subscriber_msisdn, month, call_type)
)
WHERE used > allowance
QUALIFY row_number() OVER (
    PARTITION BY subscriber_msisdn, month, call_type ORDER BY call_start_time, cdr_id
) = 1
