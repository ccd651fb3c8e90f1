SELECT alarms.record_id, alarms.sync_key, alarm_ms, alarms.other_topic AS missing_topic,
    cause.record_id AS trigger_record_id
FROM alarms
JOIN sides AS cause ON cause.arrival = due
LEFT JOIN sides AS newer ON newer.previous_id = alarms.record_id
WHERE window_s = 3600 AND (newer.arrival IS NULL OR due < newer.arrival)
