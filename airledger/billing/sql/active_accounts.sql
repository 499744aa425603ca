-- The active subscribers with their tariff, and the reason if they cannot be billed.
SELECT subscriber_id, msisdn AS subscriber_msisdn, e.plan_id, t.* EXCLUDE (plan_id),
       coalesce(e.first_ranked, 0) AS first_ranked,
       CASE
           WHEN e.first_ranked IS NULL THEN 'NO_PLAN'
           WHEN e.first_ranked > 1 THEN 'TIED_PLANS'
           WHEN t.plan_id IS NULL THEN 'NO_TARIFF'
           WHEN call_rate_per_minute + sms_rate_per_message + data_rate_per_mb IS NULL
               THEN 'NULL_RATE'
       END AS reason
FROM subscribers
LEFT JOIN {first_enrolments} AS e ON e.subscriber_msisdn = msisdn
LEFT JOIN tariff_plans AS t ON t.plan_id = e.plan_id
WHERE status = 'ACTIVE'
