SELECT billing_period_start, billing_period_end, status, count(*) AS invoices,
       count(DISTINCT subscriber_id) AS subscribers, sum(i.billed)::DECIMAL(18, 2) AS billed,
       sum(paid)::DECIMAL(18, 2) AS collected, sum(total_amount_due)::DECIMAL(18, 2) AS outstanding,
       count(*) FILTER (total_amount_due = 0 AND paid = 0) AS zero_bills
FROM {billed_invoices} AS i
GROUP BY billing_period_start, billing_period_end, status
