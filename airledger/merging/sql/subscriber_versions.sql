SELECT msisdn, (row_number() OVER by_start)::INTEGER AS version, valid_from,
       lead(valid_from) OVER by_start AS valid_to,
       first_name, last_name, date_of_birth, email_address, registration_date, status
FROM (
    SELECT *, coalesce(file_date, DATE '2025-06-30') AS valid_from
    FROM {subscriber_images}
    WHERE file_date IS NULL OR file_date > DATE '2025-06-30'
    QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY msisdn ORDER BY valid_from)
)
WINDOW by_start AS (PARTITION BY msisdn ORDER BY valid_from)
