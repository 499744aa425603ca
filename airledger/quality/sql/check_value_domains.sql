SELECT field, text AS bad_value, count(*) AS records, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date,
       regexp_full_match(text, '[ A-Za-z]*') AND regexp_full_match(upper(trim(text, ' ')), allowed)
           AS repairable
FROM {feed_fields}
JOIN (VALUES
    ('status', 'ACTIVE|SUSPENDED|TERMINATED|INACTIVE'),
    ('call_type', 'VOICE|SMS|DATA'),
    ('call_direction', 'INBOUND|OUTBOUND'),
    ('email_address', '.*@.*\..*')
) AS domains(field, allowed) USING (field)
WHERE NOT regexp_full_match(text, allowed)
GROUP BY field, text, allowed
