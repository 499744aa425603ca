SELECT month,
       CASE
           WHEN subscriber_id IS NULL THEN 'NOT_ACTIVE'
           WHEN reason IS NOT NULL THEN 'NOT_BILLABLE'
           WHEN NOT in_period THEN 'LAST_DAY'
           WHEN coalesce(call_type, '') NOT IN ('VOICE', 'DATA', 'SMS') THEN 'NO_TYPE'
           WHEN call_type IN ('VOICE', 'DATA') AND call_duration_sec IS NULL THEN 'NO_DURATION'
           ELSE 'BILLED'
       END AS cause,
       count(*) AS records, count(DISTINCT subscriber_msisdn) AS subscribers,
       coalesce(sum(call_cost), 0)::DECIMAL(18, 2) AS network_cost
FROM {metered_cdrs} LEFT JOIN {active_accounts} USING (subscriber_msisdn)
GROUP BY month, cause
