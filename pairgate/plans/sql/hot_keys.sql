SELECT sync_key, (row_number() OVER (ORDER BY count(*) DESC, sync_key))::INT AS rank_no,
    count(*) AS records, count(*) / (SELECT count(*) FROM sides) AS record_share,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (decision = 'dropped') AS dropped
FROM sides
GROUP BY sync_key
QUALIFY rank_no <= 20
