FROM invoices WHERE total_amount_due > 0 AND status IS DISTINCT FROM 'PAID'
