SELECT sync_key, stored_topic AS present_topic, missing_topic, count(*) AS records,
    stored_record_id, min(event_ms) AS oldest_event_ms,
    min(event_ms) + 3600000 <= (SELECT max(watermark_ms) FROM sides) AS overdue
FROM sides JOIN key_states USING (sync_key)
WHERE NOT join_done
GROUP BY sync_key, stored_topic, missing_topic, stored_record_id
