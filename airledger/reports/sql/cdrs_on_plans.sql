-- The usage records with the plan that was in force on their day.
SELECT c.*, plan_id
FROM {metered_cdrs} AS c
LEFT JOIN subscriber_plans AS e
    ON e.subscriber_msisdn = c.subscriber_msisdn
   AND call_start_time::DATE BETWEEN plan_start_date AND coalesce(plan_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY cdr_id ORDER BY plan_start_date DESC, subscriber_plan_id DESC
) = 1
