-- Distinct entity types.
SELECT DISTINCT entity_type FROM entity_log
