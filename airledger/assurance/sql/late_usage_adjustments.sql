SELECT subscriber_id, month, count(*) FILTER (late) AS late_records,
       ((sum(if(late, 0, voice)) + 59) // 60 * call_rate_per_minute
        + sum(if(late, 0, other_charge)))::DECIMAL(12, 2) AS on_time_amount,
       ((sum(voice) + 59) // 60 * call_rate_per_minute + sum(other_charge))::DECIMAL(12, 2)
           AS full_amount,
       (full_amount - on_time_amount)::DECIMAL(12, 2) AS adjustment
FROM (
    SELECT subscriber_id, month, voice, call_rate_per_minute,
           megabytes * data_rate_per_mb + messages * sms_rate_per_message AS other_charge,
           strftime(c.created_at, '%Y-%m') > month AS late
    FROM {metered_cdrs} AS c JOIN {active_accounts} USING (subscriber_msisdn)
    WHERE in_period AND reason IS NULL
)
GROUP BY subscriber_id, month, call_rate_per_minute
HAVING late_records > 0
