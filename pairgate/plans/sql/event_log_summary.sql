SELECT epoch_ms(event_ms)::DATE AS event_day, event, topic, count(*) AS events,
    count(DISTINCT sync_key) AS distinct_keys, avg(waited) AS mean_ms,
    list(waited ORDER BY waited)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(waited ORDER BY waited)[(95 * count(*) + 99) // 100] AS p95_ms,
    max(waited) AS max_ms
FROM (
    SELECT *, IF(event IN ('INCOMING', 'DUPLICATE'), NULL, duration_ms) AS waited FROM decisions_log
)
GROUP BY event_day, event, topic
