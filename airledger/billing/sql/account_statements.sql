SELECT subscriber_id, (row_number() OVER in_time)::INTEGER AS line_no, entry_type, entry_id,
       entry_time, amount, (sum(amount) OVER in_time)::DECIMAL(18, 2) AS balance
FROM (
    SELECT subscriber_id, 'INVOICE' AS entry_type, invoice_id AS entry_id,
           billing_period_end::TIMESTAMP AS entry_time, billed AS amount
    FROM {billed_invoices}
    UNION ALL
    SELECT subscriber_id, 'PAYMENT', payment_id, payment_date, -payment_amount
    FROM payments JOIN invoices USING (invoice_id)
)
WINDOW in_time AS (PARTITION BY subscriber_id ORDER BY entry_time NULLS LAST, entry_type, entry_id)
