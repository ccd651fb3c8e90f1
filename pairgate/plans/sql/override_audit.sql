SELECT s.record_id, s.sync_key, s.topic, held.record_id AS replaced_record_id,
    s.event_ms - held.event_ms AS event_gap_ms,
    s.record_value IS NOT DISTINCT FROM held.record_value AS same_value
FROM sides AS s JOIN sides AS held ON held.record_id = s.previous_id
WHERE s.decision = 'replaced'
