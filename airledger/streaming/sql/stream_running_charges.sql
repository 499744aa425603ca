SELECT subscriber_msisdn, month, plan_id, count(*) AS records,
       ((sum(voice) + 59) // 60 * min(call_rate_per_minute)
        + sum(megabytes * data_rate_per_mb + messages * sms_rate_per_message))::DECIMAL(12, 2)
           AS charge,
       charge > 200 AS over_limit
FROM {metered_cdrs}
JOIN {first_enrolments} USING (subscriber_msisdn)
JOIN tariff_plans USING (plan_id)
GROUP BY subscriber_msisdn, month, plan_id
HAVING charge IS NOT NULL
