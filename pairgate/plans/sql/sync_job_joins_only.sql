SELECT DISTINCT ON (artifact) artifact AS sync_key, 'hub.terms.out' AS target_topic, first_topic,
    IF(topic = 'repo.out', record_id, first_id) AS repo_record_id,
    IF(topic = 'repo.out', first_id, record_id) AS license_record_id
FROM (
    SELECT *, fields[1] || ':' || fields[2] AS artifact,
        lag(topic) OVER own AS first_topic, lag(record_id) OVER own AS first_id
    FROM keyed
    WHERE topic != 'meta.out'
    WINDOW own AS (PARTITION BY artifact ORDER BY arrival)
)
WHERE first_topic != topic
ORDER BY arrival
