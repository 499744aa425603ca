WITH counts AS (
    SELECT feed, file_date, outcome, kind, count(*) AS records,
           dense_rank() OVER (PARTITION BY feed ORDER BY file_date) AS turn
    FROM {line_outcomes}
    GROUP BY feed, file_date, outcome, kind
)
SELECT c.* EXCLUDE (turn),
       c.records / sum(c.records) OVER (PARTITION BY c.feed, c.file_date) AS share,
       if(c.turn > 1, coalesce(p.records, 0), NULL) AS previous_records
FROM counts AS c
LEFT JOIN counts AS p ON p.feed = c.feed AND p.outcome = c.outcome AND p.turn = c.turn - 1
