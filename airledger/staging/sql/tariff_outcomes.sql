SELECT * EXCLUDE (verdict),
       if(verdict = 'STAGED' AND record_no > min(record_no) OVER same_id, 'DUPLICATE_ID', verdict)
           AS outcome
FROM (
    SELECT *,
           CASE
               WHEN NOT readable THEN 'UNREADABLE'
               WHEN coalesce(round(try_cast(monthly_fee AS DECIMAL(38, 18)), 2), 0) <= 0
                   THEN 'BAD_FEE'
               WHEN valid_to < valid_from THEN 'BAD_DATES'
               WHEN NOT regexp_full_match(plan_id, '\d{1,18}') THEN 'BAD_PLAN_ID'
               WHEN plan_name IS NULL OR valid_from IS NULL THEN 'MISSING_FIELD'
               ELSE 'STAGED'
           END AS verdict
    FROM {read_lines}
    WHERE feed = 'tariff_feed'
)
WINDOW same_id AS (PARTITION BY file_date, verdict, try_cast(plan_id AS BIGINT))
