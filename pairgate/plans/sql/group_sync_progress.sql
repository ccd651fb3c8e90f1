SELECT ['artifact', 'group', NULL, 'all'][grouping(fields[1], fields[2]) + 1] AS rollup_level,
    coalesce(fields[1], '') AS group_id, coalesce(fields[2], '') AS artifact_id,
    count(*) AS releases, count(*) FILTER (join_done) AS joined,
    count(*) FILTER (missing_topic = 'meta.out') AS waiting_for_meta,
    count(*) FILTER (missing_topic = 'repo.out') AS waiting_for_repo,
    joined / releases AS joined_share
FROM sides JOIN key_states USING (sync_key)
WHERE decision = 'stored'
GROUP BY ROLLUP (fields[1], fields[2])
