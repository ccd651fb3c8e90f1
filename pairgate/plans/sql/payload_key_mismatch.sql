SELECT sync_key,
    concat_ws(':',
        text_at(repo.doc, '/payload/groupId'),
        text_at(repo.doc, '/payload/artifactId'),
        text_at(repo.doc, '/payload/version')) AS repo_names,
    concat_ws(':',
        text_at(meta.doc, '/input/input/payload/groupId'),
        text_at(meta.doc, '/input/input/payload/artifactId'),
        text_at(meta.doc, '/input/input/payload/version')) AS meta_names,
    repo_names = meta_names AS sides_agree
FROM pairs
WHERE repo_names != sync_key OR meta_names != sync_key
