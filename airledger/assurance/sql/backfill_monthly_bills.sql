WITH rated AS (
    SELECT subscriber_id, (a.month || '-01')::DATE AS billing_period_start, plan_id,
           coalesce(
               (sum(voice) + 59) // 60 * min(call_rate_per_minute)
               + sum(megabytes * data_rate_per_mb + messages * sms_rate_per_message), 0
           )::DECIMAL(12, 2) AS rated_amount
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT month) FROM {metered_cdrs})) AS month
        FROM {active_accounts}
        WHERE reason IS NULL
    ) AS a
    LEFT JOIN {metered_cdrs} AS c
        ON c.subscriber_msisdn = a.subscriber_msisdn AND c.month = a.month AND in_period
    GROUP BY subscriber_id, a.month, plan_id
), invoiced AS (
    SELECT subscriber_id, billing_period_start, sum(billed)::DECIMAL(18, 2) AS invoiced_amount
    FROM {billed_invoices}
    WHERE billing_period_end = last_day(billing_period_start)
    GROUP BY ALL
)
SELECT *, (rated_amount - coalesce(invoiced_amount, 0))::DECIMAL(18, 2) AS difference
FROM rated LEFT JOIN invoiced USING (subscriber_id, billing_period_start)
