WITH done AS (
    SELECT subscriber_id, 'KEPT' AS action, count(*) AS period_invoices
    FROM invoices
    WHERE billing_period_start = DATE '2025-06-01' AND billing_period_end = DATE '2025-06-30'
    GROUP BY subscriber_id
)
SELECT *, NULL::DECIMAL(12, 2) AS new_amount FROM done
UNION ALL
SELECT subscriber_id, 'BILLED', 1, amount
FROM {june_bills} ANTI JOIN done USING (subscriber_id)
WHERE reason IS NULL
