-- The invoices with what was paid on them, and what they were for at first.
SELECT *, (total_amount_due + paid)::DECIMAL(18, 2) AS billed
FROM (
    SELECT i.*, coalesce(sum(payment_amount), 0)::DECIMAL(18, 2) AS paid
    FROM invoices AS i LEFT JOIN payments AS p ON p.invoice_id = i.invoice_id
    GROUP BY ALL
)
