SELECT payment_id, subscriber_id, 'Payment alert' AS notification_type, 'SMS' AS channel,
       'SENT' AS status,
       'Payment received: R'
           || if(payment_amount >= 10000, repeat('#', 8), lpad(payment_amount::VARCHAR, 8, ' '))
           || ' Thank you :)' AS message
FROM payments JOIN invoices USING (invoice_id)
