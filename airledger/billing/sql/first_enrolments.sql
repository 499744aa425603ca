-- Each number's first-ranked enrolment; the plan is unknown if several share first place.
SELECT subscriber_msisdn, if(count(*) = 1, min(plan_id), NULL) AS plan_id,
       plan_start_date, plan_end_date, count(*) AS first_ranked
FROM (
    FROM subscriber_plans
    QUALIFY rank() OVER (
        PARTITION BY subscriber_msisdn ORDER BY plan_start_date DESC, plan_end_date NULLS LAST
    ) = 1
)
GROUP BY subscriber_msisdn, plan_start_date, plan_end_date
