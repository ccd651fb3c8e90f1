SELECT record_id, topic, sync_key,
    len(list_filter(fields, lambda field: field = ''))::INT AS empty_fields
FROM keyed
