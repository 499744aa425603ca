SELECT msisdn, first_name, last_name, date_of_birth, email_address, registration_date, status,
       file_date AS last_file_date, count(file_date) OVER (PARTITION BY msisdn) AS times_staged
FROM {subscriber_images}
QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY file_date DESC NULLS LAST) = 1
