SELECT invoice_id, subscriber_id, 'Billing alert' AS notification_type, 'EMAIL' AS channel,
       'SENT' AS status,
       'Your bill for ' || rpad(monthname(billing_period_start), 9, ' ') || ' '
           || year(billing_period_start) || ' is R'
           || if(total_amount_due >= 1000000, repeat('#', 11),
                 lpad(regexp_replace(total_amount_due::VARCHAR, '(\d)(\d{3}\.)', '\1,\2'), 11, ' '))
           || '. Due date: ' || strftime(billing_period_end + 14, '%d-%b-%Y') AS message
FROM invoices
