SELECT cdr_id, min(invoice_id) AS invoice_id, count(*) AS covering_invoices,
       strftime(call_start_time, '%Y-%m') AS call_month
FROM cdrs JOIN subscribers ON msisdn = subscriber_msisdn JOIN invoices USING (subscriber_id)
WHERE call_start_time BETWEEN billing_period_start::TIMESTAMP AND billing_period_end::TIMESTAMP
GROUP BY cdr_id, call_start_time
