SELECT sync_key, closer.topic AS missing_topic, count(*) AS notices,
    min(alarm_ms) AS first_alarm_ms, closer.record_id AS completing_record_id,
    max(closer.event_ms - alarm_ms) AS recovered_after_ms
FROM notices JOIN pairs USING (sync_key)
GROUP BY ALL
