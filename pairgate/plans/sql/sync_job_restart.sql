SELECT sync_key, opener.record_id AS first_record_id, closer.record_id AS second_record_id,
    IF(closer.received_on < '2024-03-07', 1, 2) AS run_no,
    run_no = 2 AND opener.received_on < '2024-03-07' AS crossed_restart
FROM pairs
