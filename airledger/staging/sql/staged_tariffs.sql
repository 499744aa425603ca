SELECT line, file_date, try_cast(plan_id AS BIGINT) AS plan_id, plan_name, description,
       try_cast(
           round(try_cast(COLUMNS('.*_(fee|rate|limit).*') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)
       ) AS '\0',
       try_cast(valid_from AS DATE) AS valid_from, try_cast(valid_to AS DATE) AS valid_to
FROM {tariff_outcomes}
WHERE outcome = 'STAGED'
