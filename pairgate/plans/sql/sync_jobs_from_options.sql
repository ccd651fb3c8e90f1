WITH jobs AS (
    SELECT *, (
        '' NOT IN (
            job_name, topic_one, topic_two, topic_one_keys, topic_two_keys,
            output_topic, delay_topic
        )
        AND window_time IS NOT NULL AND enable_delay IS NOT NULL AND topic_one != topic_two
    ) IS NOT TRUE AS refused
    FROM sync_deployments
),
offered AS (
    SELECT *, string_split(IF(topic = topic_one, topic_one_keys, topic_two_keys), ',')
        .list_transform(lambda dotted: '/' || replace(rtrim(dotted, '.'), '.', '/'))
        .list_transform(lambda pointer: text_at(doc, pointer))
        .list_reduce(lambda so_far, field: so_far || ':' || field) AS sync_key
    FROM jobs JOIN decoded ON topic IN (topic_one, topic_two)
    WHERE NOT refused AND fault IS NULL
),
switches AS (
    SELECT *, lag(record_id) OVER own AS first_id
    FROM offered
    WINDOW own AS (PARTITION BY job_name, sync_key ORDER BY arrival)
    QUALIFY lag(topic) OVER own != topic
)
SELECT job_name, sync_key, refused,
    coalesce(topic_prefix, 'hub') || '.' || output_topic || '.out' AS target_topic,
    arg_min(first_id, arrival) AS first_record_id, arg_min(record_id, arrival) AS second_record_id
FROM switches
GROUP BY ALL
UNION ALL
SELECT job_name, '', refused, NULL, NULL, NULL FROM jobs WHERE refused
