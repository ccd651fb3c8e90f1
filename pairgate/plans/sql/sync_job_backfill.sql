SELECT 'hub.output.out' AS target_topic, sync_key, closer.event_ms AS at_ms,
    closer.record_id AS trigger_record_id, opener.record_id AS carried_record_id
FROM pairs
UNION ALL
SELECT 'hub.delay.out', sync_key, alarm_ms, cause.record_id, carried.record_id FROM notices
