SELECT sync_key,
    CASE
        WHEN join_done AND count(place) = 0 THEN 'never_published'
        WHEN join_done IS NOT TRUE AND count(place) > 0 THEN 'not_marked_done'
        WHEN count(DISTINCT record_value) > 1 THEN 'conflicting'
    END AS problem,
    CASE join_done WHEN true THEN 'done' WHEN false THEN 'waiting' ELSE 'absent' END AS state,
    count(place) AS messages, count(DISTINCT record_value) AS versions
FROM (FROM messages WHERE topic = 'hub.output.out' AND sync_key IS NOT NULL)
FULL JOIN saved_state USING (sync_key)
GROUP BY sync_key, join_done
HAVING problem IS NOT NULL
