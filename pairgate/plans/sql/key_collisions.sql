SELECT sync_key, count(DISTINCT fields) AS triples, count(*) AS records,
    any_value(opener.fields != closer.fields) AS mixed_pair
FROM sides LEFT JOIN pairs USING (sync_key)
GROUP BY sync_key
HAVING triples > 1
