WITH gone AS (
    SELECT subscriber_id, msisdn AS subscriber_msisdn FROM subscribers WHERE status = 'TERMINATED'
)
SELECT *, table_name <> 'NOTIFICATION' AS in_history
FROM (
    SELECT 'SUBSCRIBER' AS table_name, subscriber_id AS row_id, subscriber_id FROM gone
    UNION ALL
    SELECT 'SUBSCRIBER_PLAN', subscriber_plan_id, subscriber_id
    FROM subscriber_plans JOIN gone USING (subscriber_msisdn)
    UNION ALL
    SELECT 'CALL_DETAIL_RECORD', cdr_id, subscriber_id FROM cdrs JOIN gone USING (subscriber_msisdn)
    UNION ALL
    SELECT 'INVOICE', invoice_id, subscriber_id FROM invoices JOIN gone USING (subscriber_id)
    UNION ALL
    SELECT 'PAYMENT', payment_id, subscriber_id
    FROM payments JOIN invoices USING (invoice_id) JOIN gone USING (subscriber_id)
    UNION ALL
    SELECT 'NOTIFICATION', notification_id, subscriber_id
    FROM notifications JOIN gone USING (subscriber_id)
)
