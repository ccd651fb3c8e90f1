SELECT consumer_group, topic, partition_no, committed_offset, max(record_offset) + 1 AS end_offset,
    count(DISTINCT record_offset) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS unread,
    min(event_ms) FILTER ((record_offset < committed_offset) IS NOT TRUE) AS oldest_unread_ms
FROM (SELECT DISTINCT consumer_group, topic FROM positions)
JOIN decoded USING (topic)
LEFT JOIN positions USING (consumer_group, topic, partition_no)
GROUP BY consumer_group, topic, partition_no, committed_offset
