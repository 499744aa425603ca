SELECT file_name, feed, file_date, count(*) AS records,
       count(*) FILTER (o.readable) AS readable,
       count(*) FILTER (NOT o.readable) AS unreadable,
       count(*) FILTER (o.readable AND source_file_name IS DISTINCT FROM file_name) AS other_source
FROM {line_outcomes} AS o
GROUP BY file_name, feed, file_date
