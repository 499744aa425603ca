SELECT subscriber_msisdn, month, plan_id, sum(voice)::BIGINT AS voice_secs,
       sum(megabytes)::BIGINT AS data_mb, sum(messages)::BIGINT AS sms_count,
       ((voice_secs + 59) // 60 * min(call_rate_per_minute) + data_mb * min(data_rate_per_mb)
        + sms_count * min(sms_rate_per_message))::DECIMAL(12, 2) AS charge
FROM {cdrs_on_plans} LEFT JOIN tariff_plans USING (plan_id)
WHERE call_type IN ('VOICE', 'DATA', 'SMS')
GROUP BY subscriber_msisdn, month, plan_id
