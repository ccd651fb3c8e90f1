SELECT sync_key, logged, count(*) FILTER (topic = 'hub.delay.out') AS published,
    logged - published AS lost, last_logged_ms,
    bool_or(topic = 'hub.output.out' AND published_ms >= last_logged_ms) IS TRUE AS joined_since
FROM (
    SELECT sync_key, count(*) AS logged, max(logged_ms) AS last_logged_ms
    FROM log_events
    WHERE event = 'DELAY' AND topic != 'NONE'
    GROUP BY sync_key
)
LEFT JOIN messages USING (sync_key)
GROUP BY sync_key, logged, last_logged_ms
HAVING lost > 0
