SELECT 'subscribers' AS table_name, count(*) AS row_count, min(subscriber_id) AS min_id,
       max(subscriber_id) AS max_id, NULL::DECIMAL(18, 2) AS money_total
FROM subscribers
UNION ALL
SELECT 'tariff_plans', count(*), min(plan_id), max(plan_id),
       coalesce(sum(monthly_fee), 0)::DECIMAL(18, 2)
FROM tariff_plans
UNION ALL
SELECT 'subscriber_plans', count(*), min(subscriber_plan_id), max(subscriber_plan_id), NULL
FROM subscriber_plans
UNION ALL
SELECT 'cdrs', count(*), min(cdr_id), max(cdr_id), coalesce(sum(call_cost), 0)::DECIMAL(18, 2)
FROM cdrs
UNION ALL
SELECT 'invoices', count(*), min(invoice_id), max(invoice_id),
       coalesce(sum(total_amount_due), 0)::DECIMAL(18, 2)
FROM invoices
UNION ALL
SELECT 'payments', count(*), min(payment_id), max(payment_id),
       coalesce(sum(payment_amount), 0)::DECIMAL(18, 2)
FROM payments
UNION ALL
SELECT 'notifications', count(*), min(notification_id), max(notification_id), NULL
FROM notifications
