SELECT feed, field, width, coalesce(max(length(text)), 0)::INTEGER AS max_length,
       count(*) FILTER (length(text) > width) AS too_long,
       count(*) FILTER (length(text) <= width AND strlen(text) > width) AS too_long_in_bytes
FROM (VALUES
    ('subscriber_feed', 'msisdn', 15),
    ('subscriber_feed', 'first_name', 100),
    ('subscriber_feed', 'last_name', 100),
    ('subscriber_feed', 'email_address', 100),
    ('subscriber_feed', 'status', 20),
    ('tariff_feed', 'plan_name', 50),
    ('tariff_feed', 'description', 255),
    ('plan_feed', 'subscriber_msisdn', 15),
    ('cdr_feed', 'subscriber_msisdn', 15),
    ('cdr_feed', 'call_type', 20),
    ('cdr_feed', 'destination_number', 20),
    ('cdr_feed', 'call_direction', 10),
    ('cdr_feed', 'source_file_name', 255)
) AS widths(feed, field, width)
LEFT JOIN {feed_fields} USING (feed, field)
GROUP BY feed, field, width
