WITH read AS (
    SELECT *, topic = 'hub.delay.out' AS is_notice,
        json_exists(doc, '/repo.out') AS has_repo, json_exists(doc, '/meta.out') AS has_meta,
        concat_ws(':',
            text_at(doc, '/repo.out/input/input/groupId'),
            text_at(doc, '/repo.out/input/input/artifactId'),
            text_at(doc, '/repo.out/input/input/version')) AS repo_key,
        concat_ws(':',
            text_at(doc, '/meta.out/input/input/input/groupId'),
            text_at(doc, '/meta.out/input/input/input/artifactId'),
            text_at(doc, '/meta.out/input/input/input/version')) AS meta_key
    FROM messages
    WHERE topic IN ('hub.output.out', 'hub.delay.out')
)
SELECT topic, partition_no, record_offset,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN sync_key IS NULL THEN 'no_key'
        WHEN has_repo::INT + has_meta::INT != IF(is_notice, 1, 2) THEN 'wrong_sides'
        WHEN is_notice AND string_at(doc, '/error') IS DISTINCT FROM
            'Missing information from ' || IF(has_repo, 'meta.out', 'repo.out') THEN 'wrong_error'
        WHEN has_repo AND repo_key != sync_key OR has_meta AND meta_key != sync_key
            THEN 'key_mismatch'
    END AS problem,
    sync_key
FROM read
WHERE problem IS NOT NULL
