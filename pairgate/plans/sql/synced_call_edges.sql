WITH edges AS (
    SELECT sync_key, long_at(edge, '$[0]') AS caller, long_at(edge, '$[1]') AS callee,
        count(*) AS calls
    FROM (SELECT sync_key, unnest(json_extract(meta.doc, '$.payload.edges[*]')) AS edge FROM pairs)
    WHERE json_array_length(edge) = 2 AND caller IS NOT NULL AND callee IS NOT NULL
    GROUP BY ALL
),
nodes AS (
    SELECT sync_key, long_at(node, '$') AS callee, bool_or((place <= own) IS TRUE) AS is_own
    FROM (
        SELECT sync_key, long_at(meta.doc, '/payload/numInternalNodes') AS own,
            unnest(json_extract(meta.doc, '$.payload.nodes[*]')) AS node,
            generate_subscripts(json_extract(meta.doc, '$.payload.nodes[*]'), 1) AS place
        FROM pairs
    )
    GROUP BY ALL
)
SELECT edges.*,
    CASE is_own WHEN true THEN 'internal' WHEN false THEN 'external' ELSE 'dangling' END
        AS callee_kind
FROM edges LEFT JOIN nodes USING (sync_key, callee)
