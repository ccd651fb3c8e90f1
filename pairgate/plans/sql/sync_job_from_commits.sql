SELECT DISTINCT ON (sync_key) sync_key, first_record_id, record_id AS second_record_id,
    sync_key IN (
        SELECT sync_key FROM committed WHERE is_read GROUP BY ALL HAVING count(DISTINCT topic) = 2
    ) AS joined_before
FROM (
    SELECT *, lag(topic) OVER own AS first_topic, lag(record_id) OVER own AS first_record_id
    FROM committed
    WHERE NOT is_read
    WINDOW own AS (PARTITION BY sync_key ORDER BY arrival)
)
WHERE first_topic != topic
ORDER BY arrival
