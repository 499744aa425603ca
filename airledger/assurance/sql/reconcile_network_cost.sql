SELECT subscriber_id, amount AS rated_amount, network_cost, uncosted_records,
       (amount - network_cost)::DECIMAL(18, 2) AS margin,
       abs(margin) > 10 AND abs(margin) * 2 > greatest(amount, network_cost) AS flagged
FROM {june_bills}
WHERE reason IS NULL
