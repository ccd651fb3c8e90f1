SELECT sync_key, count(DISTINCT topic) = 2 AS join_done, count(*) AS records,
    IF(join_done, NULL, any_value(topic)) AS stored_topic,
    IF(join_done, NULL, arg_max(record_id, arrival)) AS stored_record_id
FROM committed
WHERE is_read
GROUP BY sync_key
