SELECT subscriber_id, subscriber_msisdn AS msisdn, reason, plan_id, first_ranked, usage_records
FROM {june_bills}
WHERE reason IS NOT NULL
