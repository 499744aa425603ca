SELECT table_name, row_id, 'DELETE' AS change_type, 'SYSTEM' AS changed_by,
       coalesce(call_cost, total_amount_due, payment_amount)::DECIMAL(12, 2) AS amount
FROM {purge_terminated_subscribers}
LEFT JOIN (SELECT 'CALL_DETAIL_RECORD' AS table_name, cdr_id AS row_id, call_cost FROM cdrs)
    USING (table_name, row_id)
LEFT JOIN (SELECT 'INVOICE' AS table_name, invoice_id AS row_id, total_amount_due FROM invoices)
    USING (table_name, row_id)
LEFT JOIN (SELECT 'PAYMENT' AS table_name, payment_id AS row_id, payment_amount FROM payments)
    USING (table_name, row_id)
WHERE in_history
