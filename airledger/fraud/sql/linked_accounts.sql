WITH RECURSIVE links AS (
    SELECT a.subscriber_id AS src, b.subscriber_id AS dst
    FROM subscribers AS a JOIN subscribers AS b USING (first_name, last_name, date_of_birth)
    UNION
    SELECT a.subscriber_id, b.subscriber_id
    FROM subscribers AS a
    JOIN subscribers AS b
        ON translate(a.email_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(b.email_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), reach AS (
    SELECT subscriber_id, subscriber_id AS member FROM subscribers
    UNION
    SELECT subscriber_id, dst FROM reach JOIN links ON src = member
)
SELECT r.subscriber_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
       coalesce(sum(total_amount_due), 0)::DECIMAL(18, 2) AS group_debt
FROM reach AS r LEFT JOIN {open_invoices} AS i ON i.subscriber_id = member
GROUP BY r.subscriber_id
