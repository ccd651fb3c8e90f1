SELECT topic, partition_no, count(*) AS records,
    count(*) - count(DISTINCT record_offset) AS redelivered,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
    max(skipped) AS largest_gap
FROM (
    SELECT *, greatest(record_offset - lag(record_offset) OVER own - 1, 0) AS skipped
    FROM topic_records
    WINDOW own AS (PARTITION BY topic, partition_no ORDER BY record_offset)
)
GROUP BY topic, partition_no
