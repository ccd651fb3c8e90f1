SELECT record_id,
    string_at(doc, '/input/input/input/groupId') AS group_id,
    string_at(doc, '/input/input/input/artifactId') AS artifact_id,
    string_at(doc, '/input/input/input/version') AS version_text,
    string_at(doc, '/input/payload/link') AS graph_link,
    (json_type(doc, '/payload') = 'OBJECT') IS TRUE AS has_graph,
    string_at(doc, '/payload/product') AS product,
    long_at(doc, '/payload/index') AS graph_index,
    long_at(doc, '/payload/numInternalNodes') AS internal_nodes,
    length_at(doc, '/payload/nodes') AS node_count,
    length_at(doc, '/payload/edges') AS edge_count,
    long_at(doc, '/created_at') AS created_s
FROM sides
WHERE topic = 'meta.out' AND json_type(doc) = 'OBJECT'
