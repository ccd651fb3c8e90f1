SELECT topic, bound_s, count(*) AS records,
    count(*) FILTER (lag_ms > bound_s * 1000) AS late_records,
    late_records / count(*) AS late_share, max(lag_ms) AS max_lag_ms
FROM (
    SELECT topic, greatest(high_ms - event_ms, 0) AS lag_ms,
        unnest([0, 60, 900, 3600, 21600, 86400]) AS bound_s
    FROM sides
)
GROUP BY topic, bound_s
