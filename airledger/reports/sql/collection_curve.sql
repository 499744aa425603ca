WITH reached AS (
    SELECT i.invoice_id, strftime(billing_period_end, '%Y-%m') AS billing_month, horizon_days,
           billed AS amount, coalesce(sum(payment_amount), 0) AS received
    FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS horizon_days FROM {billed_invoices}) AS i
    LEFT JOIN payments AS p
        ON p.invoice_id = i.invoice_id AND payment_date::DATE <= billing_period_end + horizon_days
    GROUP BY ALL
)
SELECT billing_month, horizon_days, sum(amount)::DECIMAL(18, 2) AS billed,
       sum(received)::DECIMAL(18, 2) AS collected,
       collected::DOUBLE / nullif(billed, 0)::DOUBLE AS collected_share,
       count(*) FILTER (amount > 0 AND received >= amount) AS settled_invoices
FROM reached
GROUP BY billing_month, horizon_days
