SELECT record_id, topic, partition_no, record_offset, coalesce(fault, 'unexpected_topic') AS reason,
    octet_length(record_value) AS value_bytes
FROM decoded
WHERE fault IS NOT NULL OR topic NOT IN ('repo.out', 'meta.out')
