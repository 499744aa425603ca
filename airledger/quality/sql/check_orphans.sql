WITH numbers AS (
    SELECT msisdn AS subscriber_msisdn FROM subscribers UNION SELECT msisdn FROM subscriber_feed
), plans AS (
    SELECT plan_id AS id FROM tariff_plans
    UNION
    SELECT try_cast(plan_id AS BIGINT) FROM tariff_feed WHERE regexp_full_match(plan_id, '\d{1,18}')
)
SELECT reference, orphan_value, count(*) AS records
FROM (
    SELECT 'USAGE_SUBSCRIBER' AS reference, subscriber_msisdn AS orphan_value
    FROM cdr_feed ANTI JOIN numbers USING (subscriber_msisdn)
    UNION ALL
    SELECT 'ENROLMENT_SUBSCRIBER', subscriber_msisdn
    FROM plan_feed ANTI JOIN numbers USING (subscriber_msisdn)
    UNION ALL
    SELECT 'ENROLMENT_PLAN', plan_id
    FROM plan_feed
    ANTI JOIN plans ON id = try_cast(plan_id AS BIGINT) AND regexp_full_match(plan_id, '\d{1,18}')
    UNION ALL
    SELECT 'PAYMENT_INVOICE', invoice_id::VARCHAR
    FROM payment_requests ANTI JOIN invoices USING (invoice_id)
)
WHERE orphan_value <> ''
GROUP BY ALL
