WITH held AS (
    SELECT *, lead(received_ms) OVER (PARTITION BY sync_key ORDER BY arrival) AS until_ms
    FROM sides
    WHERE decision != 'dropped'
),
hours AS (
    SELECT unnest(generate_series(min(received_ms) // 3600000, max(received_ms) // 3600000))
        * 3600000 AS hour_ms
    FROM sides
)
SELECT hour_ms,
    count(*) FILTER (decision = 'stored' AND received_ms >= hour_ms) AS opened,
    count(*) FILTER (decision = 'joined' AND received_ms >= hour_ms) AS joined,
    count(*) FILTER (waits AND topic = 'repo.out') AS waiting_for_meta,
    count(*) FILTER (waits AND topic = 'meta.out') AS waiting_for_repo,
    count(*) FILTER (decision = 'joined') AS done_keys,
    coalesce(sum(octet_length(record_value)) FILTER (waits), 0)::BIGINT AS stored_bytes
FROM (
    SELECT *, decision != 'joined' AND (until_ms < hour_ms + 3600000) IS NOT TRUE AS waits
    FROM hours JOIN held ON received_ms < hour_ms + 3600000
)
GROUP BY hour_ms
