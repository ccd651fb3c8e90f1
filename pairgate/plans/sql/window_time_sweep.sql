SELECT window_s,
    count(DISTINCT (sync_key, alarm_ms, due)) FILTER (fired) AS notices,
    count(DISTINCT sync_key) FILTER (fired) AS noticed_keys,
    count(DISTINCT sync_key) FILTER (fired AND joined_at IS NOT NULL) AS recovered_keys,
    count(DISTINCT sync_key) FILTER (joined_at IS NULL) - (noticed_keys - recovered_keys)
        AS unnoticed_keys
FROM alarms
GROUP BY window_s
