SELECT invoice_id, last(balance_after ORDER BY request_no) AS total_amount_due,
       last(status_after ORDER BY request_no) AS status,
       count(*) FILTER (outcome = 'ACCEPTED') AS accepted,
       count(*) FILTER (outcome <> 'ACCEPTED') AS refused,
       sum(if(outcome = 'ACCEPTED', payment_amount, 0))::DECIMAL(12, 2) AS paid_amount
FROM {request_decisions}
WHERE outcome <> 'UNKNOWN_INVOICE'
GROUP BY invoice_id
