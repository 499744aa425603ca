WITH moves AS (
    SELECT strftime(plan_start_date, '%Y-%m') AS month, lag(plan_id) OVER by_start AS from_plan_id,
           plan_id AS to_plan_id, plan_start_date - lag(plan_start_date) OVER by_start AS waited
    FROM (
        FROM subscriber_plans
        QUALIFY subscriber_plan_id
            = max(subscriber_plan_id) OVER (PARTITION BY subscriber_msisdn, plan_start_date)
    )
    WINDOW by_start AS (PARTITION BY subscriber_msisdn ORDER BY plan_start_date)
    QUALIFY from_plan_id <> to_plan_id
)
SELECT month, from_plan_id, to_plan_id, count(*) AS moves,
       (joined.monthly_fee - dropped.monthly_fee)::DECIMAL(12, 2) AS fee_change,
       avg(waited) AS avg_days_before
FROM moves
LEFT JOIN tariff_plans AS dropped ON dropped.plan_id = from_plan_id
LEFT JOIN tariff_plans AS joined ON joined.plan_id = to_plan_id
GROUP BY ALL
