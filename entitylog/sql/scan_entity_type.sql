-- Full history of type ad_stat, exact match.
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment
FROM entity_log WHERE entity_type = 'ad_stat'
