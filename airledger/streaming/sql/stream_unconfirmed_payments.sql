SELECT payment_id, i.subscriber_id, p.created_at,
       count(*) FILTER (n.status = 'FAILED') AS failed_notices
FROM payments AS p
JOIN invoices AS i USING (invoice_id)
LEFT JOIN notifications AS n
    ON n.subscriber_id = i.subscriber_id AND notification_type = 'Payment alert'
   AND sent_date BETWEEN p.created_at AND p.created_at + INTERVAL 1 HOUR
WHERE p.created_at IS NOT NULL
GROUP BY payment_id, i.subscriber_id, p.created_at
HAVING count(*) FILTER (n.status IN ('SENT', 'READ')) = 0
