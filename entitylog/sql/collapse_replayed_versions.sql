-- One row per distinct six-column envelope.
SELECT DISTINCT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM entity_log
