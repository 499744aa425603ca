-- The job also gives each row its payment_id.
SELECT payment_date, payment_amount, reference_number, 'INSERT' AS payment_change, invoice_id,
       subscriber_id, balance_after AS total_amount_due, status_after AS status,
       'UPDATE' AS invoice_change
FROM {request_decisions} JOIN invoices USING (invoice_id)
WHERE outcome = 'ACCEPTED'
