SELECT sync_key, count(*) AS notices, min(published_ms) AS first_notice_ms,
    max(published_ms) AS last_notice_ms, arg_max(text_at(doc, '/error'), place) AS last_error,
    joined_ms, joined_ms IS NULL AS is_open
FROM messages
LEFT JOIN (
    SELECT sync_key, min(published_ms) AS joined_ms
    FROM messages
    WHERE topic = 'hub.output.out'
    GROUP BY sync_key
) USING (sync_key)
WHERE topic = 'hub.delay.out' AND sync_key IS NOT NULL
GROUP BY sync_key, joined_ms
