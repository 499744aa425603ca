SELECT invoice_id, subscriber_id, status AS old_status, 'OVERDUE' AS new_status, total_amount_due,
       (DATE '2025-06-30' - due_date)::INTEGER AS days_overdue
FROM invoices
WHERE status IN ('UNPAID', 'PARTIALLY_PAID') AND total_amount_due > 0
  AND due_date < DATE '2025-06-30'
