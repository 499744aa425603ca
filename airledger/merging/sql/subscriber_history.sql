-- The job also gives each row its subscriber_id.
SELECT msisdn, file_date, if(row_number() OVER by_date = 1, 'INSERT', 'UPDATE') AS change_type,
       first_name, last_name, date_of_birth, email_address, registration_date, status,
       image IS DISTINCT FROM lag(image) OVER by_date AS changed
FROM {subscriber_images}
WINDOW by_date AS (PARTITION BY msisdn ORDER BY file_date NULLS FIRST)
QUALIFY file_date IS NOT NULL
