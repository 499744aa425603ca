-- The job also gives each row its subscriber_id.
SELECT msisdn, first_name, last_name, date_of_birth, email_address, registration_date, status,
       if(is_stored, stored_created_at, first_date::TIMESTAMP) AS created_at,
       if(images > 1, file_date::TIMESTAMP, updated_at) AS updated_at,
       CASE WHEN NOT is_stored THEN 'INSERTED' WHEN images > 1 THEN 'UPDATED' ELSE 'KEPT' END
           AS action
FROM (
    SELECT *, count(*) OVER number AS images, count(subscriber_id) OVER number > 0 AS is_stored,
           min(file_date) OVER number AS first_date,
           min(created_at) OVER number AS stored_created_at
    FROM {subscriber_images}
    WINDOW number AS (PARTITION BY msisdn)
    QUALIFY row_number() OVER (number ORDER BY file_date DESC NULLS LAST) = 1
)
