SELECT record_id, sync_key, topic, used.record_id AS used_record_id,
    record_value IS NOT DISTINCT FROM used.record_value AS same_value,
    partition_no = used.partition_no AND record_offset = used.record_offset AS redelivered,
    event_ms - closer.event_ms AS after_ms
FROM (SELECT *, IF(topic = 'repo.out', repo, meta) AS used FROM sides JOIN pairs USING (sync_key))
WHERE decision = 'dropped'
