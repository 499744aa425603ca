-- The job also gives each bill its invoice_id.
SELECT subscriber_id, plan_id, DATE '2025-06-01' AS billing_period_start,
       DATE '2025-06-30' AS billing_period_end, voice_secs, data_mb, sms_count,
       amount AS total_amount_due, DATE '2025-07-14' AS due_date, 'UNPAID' AS status
FROM {june_bills}
WHERE reason IS NULL
