SELECT subscriber_id, plan_id, monthly_fee,
       greatest(voice_minutes - coalesce(voice_limit_minutes, 0), 0) AS extra_minutes,
       greatest(data_mb - coalesce(data_limit_mb, 0), 0) AS extra_mb,
       greatest(sms_count - coalesce(sms_limit, 0), 0) AS extra_sms,
       (extra_minutes * call_rate_per_minute + extra_mb * data_rate_per_mb
        + extra_sms * sms_rate_per_message)::DECIMAL(12, 2) AS usage_charge,
       (monthly_fee + usage_charge)::DECIMAL(12, 2) AS total_amount_due
FROM {active_accounts} JOIN {whole_june_usage} USING (subscriber_id)
WHERE reason IS NULL
