SELECT topic, received_on, count(*) AS records, count(fault) AS malformed,
    count(*) FILTER (fault IS NULL AND topic IN ('repo.out', 'meta.out')) AS accepted,
    count(*) FILTER (fault IS NULL AND topic NOT IN ('repo.out', 'meta.out')) AS stray,
    count(*) FILTER (record_value IS NULL) AS tombstones,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    coalesce(max(octet_length(record_value)), 0) AS largest_bytes
FROM decoded
GROUP BY topic, received_on
