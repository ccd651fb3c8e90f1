WITH deliveries AS (
    SELECT received_on, row_number() OVER (ORDER BY received_on) AS delivery_no,
        max(watermark_ms) AS watermark_ms, max(arrival) AS last_arrival
    FROM sides
    GROUP BY received_on
),
due AS (
    SELECT DISTINCT sync_key, event_ms + 3600000 AS alarm_ms,
        greatest(own.delivery_no, min(reaching.delivery_no) + 1) AS delivery_no
    FROM armed
    JOIN deliveries AS own USING (received_on)
    JOIN deliveries AS reaching ON reaching.watermark_ms >= event_ms + 3600000
    GROUP BY sync_key, event_ms, own.delivery_no
)
SELECT sync_key, alarm_ms, delivery_no::INT AS delivery_no, any_value(other_topic) AS missing_topic,
    arg_max(record_id, arrival) AS carried_record_id
FROM due LEFT JOIN deliveries USING (delivery_no) JOIN sides USING (sync_key)
WHERE last_arrival IS NULL OR arrival <= last_arrival
GROUP BY sync_key, alarm_ms, delivery_no
HAVING count(DISTINCT topic) = 1
