SELECT sync_key,
    arg_max(record_id, (partition_no, record_offset)) FILTER (topic = 'repo.out') AS repo_record_id,
    arg_min(record_id, (partition_no, record_offset)) FILTER (topic = 'meta.out') AS meta_record_id,
    count(*) FILTER (topic = 'repo.out') - 1 AS replaced,
    count(*) FILTER (topic = 'meta.out') - 1 AS dropped
FROM (SELECT DISTINCT ON (topic, partition_no, record_offset) * FROM sides ORDER BY record_id)
GROUP BY sync_key
HAVING count(DISTINCT topic) = 2
