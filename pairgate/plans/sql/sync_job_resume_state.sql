WITH offered AS (
    SELECT sync_key, topic, record_id, event_ms, arrival
    FROM sides ANTI JOIN (FROM saved_state WHERE join_done) USING (sync_key)
    UNION ALL
    SELECT sync_key, stored_topic, NULL, epoch_us(stored_event_ts) // 1000, 0
    FROM saved_state
    WHERE NOT join_done AND stored_topic IN ('repo.out', 'meta.out')
)
SELECT DISTINCT ON (sync_key) sync_key, held.topic AS first_topic,
    held.record_id AS first_record_id, held.event_ms AS first_event_ms,
    held.arrival = 0 AS from_saved_state, record_id AS second_record_id
FROM (SELECT *, lag(offered) OVER (PARTITION BY sync_key ORDER BY arrival) AS held FROM offered)
WHERE held.topic != topic
ORDER BY arrival
