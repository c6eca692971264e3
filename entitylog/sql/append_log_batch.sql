-- The log appended twice (and once more with nothing).
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM entity_log
UNION ALL
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM entity_log
