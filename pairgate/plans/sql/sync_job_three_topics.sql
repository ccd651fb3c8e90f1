SELECT sync_key, repo.record_id AS repo_record_id, meta.record_id AS meta_record_id,
    coalesce(
        arg_max(record_id, arrival) FILTER (arrival < closer.arrival), arg_min(record_id, arrival)
    ) AS license_record_id,
    coalesce(max(closer.topic) FILTER (arrival < closer.arrival), 'license.out') AS last_topic
FROM pairs JOIN keyed USING (sync_key)
WHERE topic = 'license.out'
GROUP BY ALL
