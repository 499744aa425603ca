SELECT feed, file_date, field, problem, text AS field_value,
       (count(*) OVER (PARTITION BY line))::INTEGER AS faults
FROM {feed_fields}
WHERE problem IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY line)
