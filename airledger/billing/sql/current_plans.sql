SELECT e.*,
       CASE
           WHEN plan_start_date > DATE '2025-06-30' THEN 'FUTURE'
           WHEN plan_end_date < DATE '2025-06-30' THEN 'LAPSED'
           ELSE 'IN_FORCE'
       END AS state,
       valid_from <= DATE '2025-06-30' AND coalesce(valid_to >= DATE '2025-06-30', true)
           AS tariff_valid
FROM {first_enrolments} AS e LEFT JOIN tariff_plans AS t ON t.plan_id = e.plan_id
