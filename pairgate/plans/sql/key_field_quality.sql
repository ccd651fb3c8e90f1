SELECT topic, field_name,
    CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'NULL' THEN 'json_null'
        WHEN kind IN ('OBJECT', 'ARRAY') THEN 'container'
        WHEN kind != 'VARCHAR' THEN 'not_string'
        WHEN spelled = '' THEN 'empty'
        WHEN regexp_matches(spelled, '^[ \t\r\n]|[ \t\r\n]$') THEN 'padded'
        WHEN contains(spelled, ':') THEN 'has_colon'
        WHEN strlen(spelled) > length(spelled) THEN 'non_ascii'
        ELSE 'ok'
    END AS finding,
    count(*) AS records, count(DISTINCT sync_key) AS distinct_keys,
    count(DISTINCT sync_key) FILTER (NOT join_done) AS unjoined_keys
FROM (
    SELECT *, json_type(doc, key_root || '/' || field_name) AS kind,
        string_at(doc, key_root || '/' || field_name) AS spelled
    FROM (SELECT *, unnest(['groupId', 'artifactId', 'version']) AS field_name FROM sides)
)
JOIN key_states USING (sync_key)
GROUP BY ALL
