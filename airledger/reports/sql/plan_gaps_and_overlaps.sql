WITH calendar AS (
    SELECT subscriber_msisdn,
           unnest(generate_series(min(plan_start_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE
               AS on_day
    FROM subscriber_plans
    GROUP BY subscriber_msisdn
), faulty AS (
    SELECT c.*, count(plan_id) AS enrolments, if(enrolments = 0, 'GAP', 'OVERLAP') AS kind
    FROM calendar AS c
    LEFT JOIN subscriber_plans AS e
        ON e.subscriber_msisdn = c.subscriber_msisdn
       AND on_day BETWEEN plan_start_date AND coalesce(plan_end_date, 'infinity')
    GROUP BY c.subscriber_msisdn, on_day
    HAVING enrolments <> 1
)
SELECT subscriber_msisdn, min(on_day) AS from_date, max(on_day) AS to_date, kind,
       count(*)::INTEGER AS days, max(enrolments)::INTEGER AS max_enrolments
FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_msisdn, kind ORDER BY on_day) AS place
    FROM faulty
)
GROUP BY subscriber_msisdn, kind, on_day - place::INTEGER
