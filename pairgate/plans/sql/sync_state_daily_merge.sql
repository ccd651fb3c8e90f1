SELECT sync_key, join_done, stored_topic, stored_record_id, max(received_on) AS changed_on
FROM sides JOIN key_states USING (sync_key)
WHERE decision != 'dropped'
GROUP BY ALL
