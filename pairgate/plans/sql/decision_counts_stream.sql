SELECT topic, event_ms // 3600000 * 3600000 AS hour_ms, count(*) AS incoming,
    count(*) FILTER (decision = 'stored') AS stored,
    count(*) FILTER (decision = 'replaced') AS replaced,
    count(*) FILTER (decision = 'joined') AS joined,
    count(*) FILTER (decision = 'dropped') AS dropped
FROM sides
GROUP BY ALL
