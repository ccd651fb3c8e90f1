SELECT topic, partition_no, count(*) FILTER (is_poisoned) AS poisoned, first_poisoned_offset,
    count(*) FILTER ((record_offset < first_poisoned_offset) IS NOT FALSE) AS readable,
    count(*) FILTER (record_offset > first_poisoned_offset AND NOT is_poisoned) AS blocked
FROM (
    SELECT topic, partition_no, record_offset, count(fault) > 0 AS is_poisoned,
        min(IF(is_poisoned, record_offset, NULL)) OVER (PARTITION BY topic, partition_no)
            AS first_poisoned_offset
    FROM decoded
    WHERE topic IN ('repo.out', 'meta.out')
    GROUP BY topic, partition_no, record_offset
)
GROUP BY topic, partition_no, first_poisoned_offset
