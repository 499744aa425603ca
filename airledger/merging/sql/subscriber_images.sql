-- Each number's stored details, which have no file date, and then its staged ones.
SELECT *, (first_name, last_name, date_of_birth, email_address, registration_date, status) AS image
FROM (FROM subscribers UNION ALL BY NAME FROM {staged_subscribers})
