SELECT DISTINCT ON (group_id, artifact_id) group_id, artifact_id,
    count(*) OVER (PARTITION BY group_id, artifact_id) AS releases,
    sync_key AS newest_key, version_text, released_s, repo_url
FROM (
    SELECT DISTINCT ON (sync_key) sync_key,
        text_at(doc, '/repo.out/input/input/groupId') AS group_id,
        text_at(doc, '/repo.out/input/input/artifactId') AS artifact_id,
        text_at(doc, '/repo.out/input/input/version') AS version_text,
        long_at(doc, '/repo.out/input/input/date') AS released_s,
        text_at(doc, '/repo.out/payload/repoUrl') AS repo_url
    FROM messages
    WHERE topic = 'hub.output.out' AND sync_key IS NOT NULL
        AND json_type(doc, '/repo.out') = 'OBJECT'
    ORDER BY place
)
ORDER BY released_s DESC NULLS LAST, sync_key DESC
