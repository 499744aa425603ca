SELECT * EXCLUDE (payment_date, payment_method) FROM {request_decisions}
