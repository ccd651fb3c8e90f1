WITH RECURSIVE blocked(sync_key, hops, blocker_key) USING KEY (sync_key) AS (
    SELECT sync_key, 0, sync_key FROM key_states WHERE NOT join_done
    UNION ALL
    SELECT dependencies.sync_key, min(hops) + 1, min(blocker_key)
    FROM dependencies JOIN blocked ON blocked.sync_key = target_key
    WHERE dependencies.sync_key NOT IN (SELECT sync_key FROM recurring.blocked)
    GROUP BY dependencies.sync_key
)
SELECT * FROM blocked WHERE hops > 0
