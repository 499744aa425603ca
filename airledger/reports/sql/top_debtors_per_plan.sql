SELECT plan_id,
       (row_number() OVER (PARTITION BY plan_id ORDER BY debt DESC, subscriber_id))::INTEGER
           AS debt_rank,
       subscriber_id, debt,
       debt::DOUBLE / (sum(debt) OVER (PARTITION BY plan_id))::DOUBLE AS plan_share
FROM (
    SELECT subscriber_id, sum(total_amount_due)::DECIMAL(18, 2) AS debt
    FROM {open_invoices}
    GROUP BY subscriber_id
)
JOIN subscribers USING (subscriber_id)
LEFT JOIN {first_enrolments} ON subscriber_msisdn = msisdn
QUALIFY debt_rank <= 10
