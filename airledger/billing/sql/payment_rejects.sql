SELECT request_no, invoice_id, payment_date, payment_amount, payment_method, outcome
FROM {request_decisions}
WHERE outcome <> 'ACCEPTED'
