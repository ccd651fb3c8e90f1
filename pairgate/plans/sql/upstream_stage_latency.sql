SELECT plugin_name, host, count(*) AS runs, avg(work_s) AS mean_work_s,
    list(work_s ORDER BY work_s)[(95 * count(*) + 99) // 100] AS p95_work_s,
    avg(queue_s) AS mean_queue_s
FROM (
    SELECT DISTINCT sync_key,
        string_at(stage, '/plugin_name') AS plugin_name,
        text_at(stage, '/host') AS host,
        long_at(stage, '/consumed_at') AS consumed_at,
        long_at(stage, '/created_at') - consumed_at AS work_s,
        consumed_at - long_at(stage, '/input/created_at') AS queue_s
    FROM (
        SELECT sync_key, unnest(json_extract(doc, ['$', '$.input', '$.input.input'])) AS stage
        FROM sides
    )
)
WHERE plugin_name IS NOT NULL AND work_s IS NOT NULL
GROUP BY plugin_name, host
