-- The job also gives each entry a log_id.
SELECT o.file_date, 'STAGING_' || upper(stem) AS affected_table, outcome AS reason,
       if(o.feed = 'plan_feed',
          string_agg(coalesce(text, ''), ', ' ORDER BY place),
          string_agg(coalesce(text, ''), ',' ORDER BY place)) AS raw_record,
       source_file_name AS source_file
FROM {line_outcomes} AS o JOIN {feed_fields} USING (line)
WHERE kind = 'REJECTED'
  AND NOT (o.feed = 'tariff_feed' AND field = 'plan_id')
  AND NOT (o.feed IN ('plan_feed', 'cdr_feed') AND field = 'source_file_name')
GROUP BY line, o.file_date, o.feed, stem, outcome, source_file_name
