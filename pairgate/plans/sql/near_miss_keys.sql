WITH waiting AS (
    SELECT *, regexp_replace(sync_key, '[ \t\r\n]', '', 'g') AS bare,
        nfc_normalize(bare) AS composed
    FROM key_states
)
SELECT repo.sync_key AS repo_key, meta.sync_key AS meta_key,
    CASE
        WHEN repo.bare = meta.bare THEN 'white_space'
        WHEN repo.composed = meta.composed THEN 'unicode_form'
        ELSE 'letter_case'
    END AS cause
FROM waiting AS repo JOIN waiting AS meta ON lower(repo.composed) = lower(meta.composed)
WHERE repo.stored_topic = 'repo.out' AND meta.stored_topic = 'meta.out'
