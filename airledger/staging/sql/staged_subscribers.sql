SELECT line, file_date, msisdn, first_name, last_name,
       try_cast(date_of_birth AS DATE) AS date_of_birth, email_address,
       try_cast(registration_date AS DATE) AS registration_date, status
FROM {subscriber_outcomes}
WHERE outcome = 'STAGED'
