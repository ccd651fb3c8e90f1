WITH RECURSIVE reaches(dependent, sync_key, missing_topic, is_direct) AS (
    SELECT dependencies.sync_key, target_key, missing_topic, true
    FROM dependencies JOIN key_states ON key_states.sync_key = target_key AND NOT join_done
    UNION
    SELECT dependencies.sync_key, reaches.sync_key, missing_topic, false
    FROM dependencies JOIN reaches ON dependent = target_key
)
SELECT sync_key, missing_topic, count(*) FILTER (is_direct) AS direct_dependents,
    count(DISTINCT dependent) AS all_dependents,
    row_number() OVER (ORDER BY all_dependents DESC, sync_key) AS rank_no
FROM reaches
GROUP BY sync_key, missing_topic
