SELECT gap.topic, from_ms, until_ms, count(sync_key) AS other_records,
    count(DISTINCT sync_key) AS other_keys
FROM (
    SELECT topic, event_ms AS until_ms,
        lag(event_ms) OVER (PARTITION BY topic ORDER BY event_ms) AS from_ms
    FROM sides
    QUALIFY until_ms - from_ms > 1800000
) AS gap
LEFT JOIN sides ON other_topic = gap.topic AND event_ms > from_ms AND event_ms < until_ms
GROUP BY ALL
