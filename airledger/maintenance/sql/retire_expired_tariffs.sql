WITH marked AS (
    SELECT *, plan_id IN (
               SELECT t.plan_id FROM tariff_plans AS t WHERE valid_to < DATE '2025-06-30'
           ) AS expired
    FROM subscriber_plans
)
SELECT subscriber_plan_id, subscriber_msisdn, plan_id, plan_start_date, plan_end_date,
       'DELETE' AS change_type,
       count(*) FILTER (NOT expired) OVER (PARTITION BY subscriber_msisdn) AS remaining_enrolments
FROM marked
QUALIFY expired
