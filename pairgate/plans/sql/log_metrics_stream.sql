SELECT logged_ms // 3600000 * 3600000 AS hour_ms, event, topic, count(*) AS events,
    count(*) FILTER (error != 'NONE') AS errors, count(duration_ms) AS timed,
    avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM log_events
GROUP BY ALL
