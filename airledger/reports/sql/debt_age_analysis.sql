SELECT subscriber_id, count(*) AS open_invoices,
       sum(if(age <= 0, total_amount_due, 0))::DECIMAL(18, 2) AS not_due,
       sum(if(age BETWEEN 1 AND 30, total_amount_due, 0))::DECIMAL(18, 2) AS days_1_30,
       sum(if(age BETWEEN 31 AND 60, total_amount_due, 0))::DECIMAL(18, 2) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, total_amount_due, 0))::DECIMAL(18, 2) AS days_61_90,
       sum(if(age > 90, total_amount_due, 0))::DECIMAL(18, 2) AS over_90,
       sum(total_amount_due)::DECIMAL(18, 2) AS total_due, max(age)::INTEGER AS max_age
FROM (SELECT *, DATE '2025-06-30' - due_date AS age FROM {open_invoices})
GROUP BY subscriber_id
