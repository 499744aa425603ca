SELECT *, if(archived, file_name || '_Processed', NULL) AS archived_name
FROM (
    SELECT file_name, count(*) AS records, count(*) FILTER (kind = 'REJECTED') AS rejects,
           rejects = 0 AND bool_or(readable OR feed <> 'tariff_feed') AS archived
    FROM {line_outcomes}
    GROUP BY file_name
)
