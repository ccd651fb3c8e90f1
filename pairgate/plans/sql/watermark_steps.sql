SELECT record_id, topic, row_number() OVER (ORDER BY arrival) AS step_no, watermark_ms,
    event_ms - high_ms AS advance_ms
FROM rising
