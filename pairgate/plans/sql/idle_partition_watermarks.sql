SELECT minute_ms, count(*) AS active_partitions, min(own_ms) AS slowest_ms,
    max(min(own_ms)) OVER so_far AS watermark_ms,
    max(max(own_ms)) OVER so_far - max(min(own_ms)) OVER so_far AS lead_ms
FROM (
    SELECT received_ms // 60000 * 60000 AS minute_ms,
        max(max(event_ms)) OVER (PARTITION BY topic, partition_no ORDER BY minute_ms) - 3600001
            AS own_ms
    FROM sides
    GROUP BY topic, partition_no, minute_ms
)
GROUP BY minute_ms
WINDOW so_far AS (ORDER BY minute_ms)
