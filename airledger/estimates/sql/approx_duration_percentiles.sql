SELECT month, call_type, len(durations) AS records,
       durations[(records * 50 + 99) // 100] AS p50,
       durations[(records * 90 + 99) // 100] AS p90,
       durations[(records * 99 + 99) // 100] AS p99,
       durations[-1] AS max_secs
FROM (
    SELECT month, call_type, list(call_duration_sec ORDER BY call_duration_sec) AS durations
    FROM {metered_cdrs}
    WHERE call_type IN ('VOICE', 'DATA') AND call_duration_sec IS NOT NULL
    GROUP BY month, call_type
)
