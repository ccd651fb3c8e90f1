SELECT dependencies.sync_key, place::INT AS dependency_no, target_key,
    text_at(element, '/scope') AS dependency_scope,
    (json_extract(element, '/optional')::VARCHAR = 'true') IS TRUE AS is_optional,
    CASE join_done WHEN true THEN 'joined' WHEN false THEN 'waiting' ELSE 'unknown' END
        AS target_status
FROM dependencies LEFT JOIN key_states ON key_states.sync_key = target_key
