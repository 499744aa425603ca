SELECT subscriber_id, quotes[1].plan_id AS best_plan_id, quotes[1].price AS best_price,
       quotes[2].plan_id AS next_plan_id, quotes[2].price AS next_price
FROM (
    SELECT subscriber_id, (
        SELECT list_sort(list(struct_pack(
            price := (monthly_fee + voice_minutes * call_rate_per_minute
                      + data_mb * data_rate_per_mb
                      + sms_count * sms_rate_per_message)::DECIMAL(12, 2),
            plan_id := plan_id
        )))
        FROM tariff_plans
        WHERE call_rate_per_minute + sms_rate_per_message + data_rate_per_mb IS NOT NULL
          AND monthly_fee > 0
          AND DATE '2025-06-30' BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    ) AS quotes
    FROM subscribers JOIN {whole_june_usage} USING (subscriber_id)
    WHERE status = 'ACTIVE'
)
WHERE quotes IS NOT NULL
