SELECT record_id,
    string_at(doc, '/input/input/groupId') AS group_id,
    string_at(doc, '/input/input/artifactId') AS artifact_id,
    string_at(doc, '/input/input/version') AS version_text,
    long_at(doc, '/input/input/date') AS released_s,
    string_at(doc, '/input/payload/projectName') AS project_name,
    string_at(doc, '/input/payload/packagingType') AS packaging,
    length_at(doc, '/input/payload/dependencyData/dependencies') AS dependency_count,
    string_at(doc, '/payload/repoUrl') AS repo_url,
    string_at(doc, '/payload/repoType') AS repo_type,
    string_at(doc, '/payload/repoPath') AS repo_path,
    string_at(doc, '/host') AS host,
    long_at(doc, '/created_at') AS created_s
FROM sides
WHERE topic = 'repo.out' AND json_type(doc) = 'OBJECT'
