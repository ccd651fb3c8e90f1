SELECT DISTINCT ON (sync_key) sync_key, partition_no, record_offset, published_ms,
    octet_length(record_value) AS value_bytes
FROM messages
WHERE topic = 'hub.output.out' AND sync_key IS NOT NULL
    AND json_exists(doc, '/repo.out') AND json_exists(doc, '/meta.out')
ORDER BY place
