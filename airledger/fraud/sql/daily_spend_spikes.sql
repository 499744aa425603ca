SELECT *, day_cost::DOUBLE * 28 / nullif(prior_cost, 0)::DOUBLE AS ratio
FROM (
    SELECT *, coalesce(sum(day_cost) OVER (
               PARTITION BY subscriber_msisdn ORDER BY usage_date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0)::DECIMAL(18, 2) AS prior_cost
    FROM (
        SELECT subscriber_msisdn, call_start_time::DATE AS usage_date,
               coalesce(sum(call_cost), 0)::DECIMAL(18, 2) AS day_cost
        FROM cdrs
        GROUP BY ALL
    )
)
WHERE usage_date >= (SELECT min(call_start_time)::DATE + 28 FROM cdrs)
  AND day_cost >= 50 AND day_cost * 28 > prior_cost * 10
