WITH RECURSIVE
needs AS (
    SELECT DISTINCT sync_key, target_key
    FROM dependencies
    WHERE target_key IN (SELECT sync_key FROM pairs)
),
placed(sync_key, wave) USING KEY (sync_key) AS (
    SELECT sync_key, 0 FROM pairs ANTI JOIN needs USING (sync_key)
    UNION ALL
    SELECT needs.sync_key, max(wave) + 1
    FROM needs LEFT JOIN recurring.placed AS below ON below.sync_key = target_key
    WHERE needs.sync_key NOT IN (SELECT sync_key FROM recurring.placed)
    GROUP BY needs.sync_key
    HAVING count(wave) = count(*)
)
SELECT sync_key, count(target_key) AS joined_dependencies, wave
FROM pairs LEFT JOIN needs USING (sync_key) LEFT JOIN placed USING (sync_key)
GROUP BY sync_key, wave
