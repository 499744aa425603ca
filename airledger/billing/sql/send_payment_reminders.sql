-- The job also gives each reminder its message.
SELECT subscriber_id, count(*) AS overdue_invoices,
       sum(total_amount_due)::DECIMAL(18, 2) AS overdue_amount, min(due_date) AS oldest_due_date,
       if(email_address IS NULL, 'SMS', 'EMAIL') AS channel
FROM {open_invoices} LEFT JOIN subscribers USING (subscriber_id)
WHERE due_date < DATE '2025-06-30' AND subscriber_id NOT IN (
    SELECT n.subscriber_id
    FROM notifications AS n
    WHERE notification_type = 'Payment reminder' AND n.status IN ('SENT', 'READ')
      AND sent_date::DATE BETWEEN DATE '2025-06-17' AND DATE '2025-06-30'
)
GROUP BY subscriber_id, email_address
