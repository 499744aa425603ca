SELECT strftime(payment_date, '%Y-%m') AS month, sum(payment_amount)::DECIMAL(18, 2) AS revenue,
       count(*) AS payments
FROM payments
GROUP BY ALL
