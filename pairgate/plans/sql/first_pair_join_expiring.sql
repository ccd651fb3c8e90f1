WITH RECURSIVE
switches AS (
    SELECT sync_key, arrival, record_id, received_at,
        lag(record_id) OVER own AS first_record_id, lag(received_at) OVER own AS opened_at
    FROM sides
    WINDOW own AS (PARTITION BY sync_key ORDER BY arrival)
    QUALIFY lag(topic) OVER own != topic AND received_at <= opened_at + INTERVAL 24 HOURS
),
joins(sync_key, join_no, completing) AS (
    SELECT sync_key, 1, arg_min(switches, arrival) FROM switches GROUP BY sync_key
    UNION ALL
    SELECT sync_key, join_no + 1, arg_min(switches, arrival)
    FROM joins JOIN switches USING (sync_key)
    WHERE opened_at > completing.received_at + INTERVAL 24 HOURS
    GROUP BY sync_key, join_no
)
SELECT sync_key, join_no, completing.first_record_id, completing.record_id AS second_record_id
FROM joins
