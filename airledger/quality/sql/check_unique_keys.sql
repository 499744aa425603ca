WITH contents AS (
    SELECT line, list(text ORDER BY place) AS content
    FROM {feed_fields}
    WHERE field <> 'source_file_name'
    GROUP BY line
), keyed AS (
    SELECT key_name, line, file_date, list(text ORDER BY place) AS parts
    FROM {feed_fields}
    JOIN (VALUES
        ('SUBSCRIBER', 'subscriber_feed', ['msisdn']),
        ('TARIFF_ID', 'tariff_feed', ['plan_id']),
        ('TARIFF_NAME', 'tariff_feed', ['plan_name']),
        ('ENROLMENT', 'plan_feed', ['subscriber_msisdn', 'plan_id', 'plan_start_date']),
        ('USAGE', 'cdr_feed',
            ['subscriber_msisdn', 'call_type', 'call_start_time', 'call_end_time'])
    ) AS business_keys(key_name, feed, fields) USING (feed)
    WHERE list_contains(fields, field)
    GROUP BY ALL
    HAVING count(text) = count(*)
)
SELECT key_name, file_date, array_to_string(parts, '|') AS key_text, count(*) AS records,
       count(DISTINCT content) AS variants
FROM keyed JOIN contents USING (line)
GROUP BY key_name, file_date, parts
HAVING records > 1
