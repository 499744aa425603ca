SELECT invoice_id, 0 AS version, subscriber_id, 'INSERT' AS change_type, NULL::BIGINT AS payment_id,
       billed::DECIMAL(12, 2) AS total_amount_due, 'UNPAID' AS status,
       created_at AS change_timestamp
FROM {billed_invoices}
UNION ALL
SELECT invoice_id, (row_number() OVER booked)::INTEGER, subscriber_id, 'UPDATE', payment_id,
       (billed - sum(payment_amount) OVER booked)::DECIMAL(12, 2),
       if(billed = sum(payment_amount) OVER booked, 'PAID', 'PARTIALLY_PAID'), p.created_at
FROM {billed_invoices} JOIN payments AS p USING (invoice_id)
WINDOW booked AS (PARTITION BY invoice_id ORDER BY payment_id)
