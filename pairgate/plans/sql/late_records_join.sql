SELECT record_id, sync_key, topic, high_ms - 3600001 - event_ms AS behind_ms, decision AS outcome
FROM sides
WHERE behind_ms >= 0
