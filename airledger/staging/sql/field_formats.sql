-- Each feed's fields in order, with a width or a format: Date, Time, Number or Money.
SELECT feed, place, split_part(entry, ':', 1) AS field, split_part(entry, ':', 2) AS format
FROM (
    SELECT feed, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (VALUES
        ('subscriber_feed', ['msisdn:20', 'first_name:100', 'last_name:100', 'date_of_birth:D',
            'email_address:100', 'registration_date:D', 'status:20', 'source_file_name:255']),
        ('tariff_feed', ['plan_id:20', 'plan_name:100', 'description:255', 'monthly_fee:M',
            'call_rate_per_minute:M', 'sms_rate_per_message:M', 'data_rate_per_mb:M',
            'data_limit_mb:M', 'voice_limit_minutes:M', 'sms_limit:M', 'valid_from:D',
            'valid_to:D', 'source_file_name:255']),
        ('plan_feed', ['subscriber_msisdn:20', 'plan_id:20', 'plan_start_date:D',
            'plan_end_date:D', 'source_file_name:255']),
        ('cdr_feed', ['subscriber_msisdn:20', 'call_type:20', 'call_start_time:T',
            'call_end_time:T', 'call_duration_sec:N', 'destination_number:20', 'call_cost:N',
            'call_direction:10', 'source_file_name:255'])
    ) AS layouts(feed, entries)
)
