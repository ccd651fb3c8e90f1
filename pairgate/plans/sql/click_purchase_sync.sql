WITH typed AS (
    SELECT *, IF(json_valid(props), props, NULL) AS doc,
        coalesce(user_id::VARCHAR, '') || ':' || text_at(doc, '/k') AS sync_key
    FROM events
    WHERE event_type IN ('click', 'purchase') AND ts IS NOT NULL
),
neighbours AS (
    SELECT sync_key, row_number() OVER arrival AS place,
        lag(event_type) OVER arrival AS first_type, lag(event_id) OVER arrival AS first_event_id,
        event_id AS second_event_id, epoch_us(ts) - lag(epoch_us(ts)) OVER arrival AS wait_us
    FROM typed
    WINDOW arrival AS (PARTITION BY sync_key ORDER BY ts, event_id, event_type)
    QUALIFY first_type != event_type
)
SELECT DISTINCT ON (sync_key) * EXCLUDE (place) FROM neighbours ORDER BY place
