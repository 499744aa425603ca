SELECT count(*) AS active_subscribers,
       count(*) FILTER (msisdn IN (
           SELECT subscriber_msisdn
           FROM subscriber_plans
           WHERE plan_start_date <= DATE '2025-06-30'
             AND coalesce(plan_end_date >= DATE '2025-06-30', true)
       )) AS with_plan,
       count(*) FILTER (msisdn IN (
           SELECT subscriber_msisdn FROM {metered_cdrs} WHERE month = '2025-06'
       )) AS with_usage
FROM subscribers
WHERE status = 'ACTIVE'
