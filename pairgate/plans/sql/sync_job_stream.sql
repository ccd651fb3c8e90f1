SELECT 'hub.output.out' AS target_topic, sync_key, closer.event_ms AS at_ms,
    opener.topic AS first_topic, opener.record_id AS first_record_id,
    closer.record_id AS second_record_id
FROM pairs
UNION
SELECT 'hub.delay.out', sync_key, alarm_ms, carried.topic, NULL, NULL
FROM notices ANTI JOIN pairs USING (sync_key)
