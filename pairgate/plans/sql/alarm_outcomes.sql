SELECT alarms.record_id, alarms.sync_key, alarm_ms,
    CASE
        WHEN fired THEN 'fired'
        WHEN alarm_ms = opener.event_ms + 3600000 THEN 'cancelled'
        WHEN due IS NOT NULL THEN 'stale'
        ELSE 'pending'
    END AS outcome,
    IF(outcome = 'cancelled', closer.record_id, cause.record_id) AS decided_by
FROM alarms
LEFT JOIN pairs USING (sync_key)
LEFT JOIN sides AS cause ON cause.arrival = due
WHERE window_s = 3600
