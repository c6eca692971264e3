-- The warehouse copy holds every log row once, values unchanged.
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM entity_log
