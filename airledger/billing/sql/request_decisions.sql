-- The payment requests, judged one after the other.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY request_no) AS turn
    FROM payment_requests
), steps AS (
    SELECT invoice_id, 0::BIGINT AS turn, NULL::BIGINT AS request_no, '' AS outcome,
           total_amount_due AS balance, status
    FROM invoices
    UNION ALL
    SELECT invoice_id, turn, request_no, verdict,
           if(verdict = 'ACCEPTED', balance - payment_amount, balance)::DECIMAL(12, 2),
           CASE
               WHEN verdict <> 'ACCEPTED' THEN status
               WHEN balance = payment_amount THEN 'PAID'
               ELSE 'PARTIALLY_PAID'
           END
    FROM (
        SELECT q.*, balance, status,
               CASE
                   WHEN status = 'PAID' THEN 'ALREADY_PAID'
                   WHEN coalesce(payment_amount, 0) <= 0 THEN 'BAD_AMOUNT'
                   WHEN length(payment_method) > 20 THEN 'BAD_METHOD'
                   WHEN payment_amount > balance THEN 'OVERPAYMENT'
                   ELSE 'ACCEPTED'
               END AS verdict
        FROM steps AS s JOIN queue AS q ON q.invoice_id = s.invoice_id AND q.turn = s.turn + 1
    )
)
SELECT r.*, coalesce(s.outcome, 'UNKNOWN_INVOICE') AS outcome, balance AS balance_after,
       status AS status_after,
       if(s.outcome = 'ACCEPTED', 'REF-' || r.invoice_id, NULL) AS reference_number
FROM payment_requests AS r LEFT JOIN steps AS s ON s.request_no = r.request_no
