SELECT sync_key,
    opener.topic AS first_topic, opener.record_id AS first_record_id,
    closer.topic AS second_topic, closer.record_id AS second_record_id,
    closer.event_ms - opener.event_ms AS wait_ms
FROM pairs
