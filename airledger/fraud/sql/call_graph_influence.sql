WITH RECURSIVE shares AS (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM {call_edges}
), ranks AS (
    SELECT 0 AS step, subscriber_id, 1::DOUBLE AS score FROM subscribers
    UNION ALL
    SELECT r.step + 1, r.subscriber_id,
           0.15 + 0.85 * (coalesce(sum(sender.score * share), 0) + (
               SELECT avg(if(subscriber_id IN (SELECT src FROM shares), 0, score)) FROM ranks
           ))
    FROM ranks AS r
    LEFT JOIN shares ON dst = r.subscriber_id
    LEFT JOIN ranks AS sender ON sender.subscriber_id = src
    WHERE r.step < 10
    GROUP BY r.step, r.subscriber_id
)
SELECT subscriber_id, score, count(src) AS callers
FROM ranks LEFT JOIN shares ON dst = subscriber_id
WHERE step = 10
GROUP BY subscriber_id, score
