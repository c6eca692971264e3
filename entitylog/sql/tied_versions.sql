-- Entities with more than one distinct payload at the same event time.
SELECT entity_type, entity_href, event_moment, count(DISTINCT entity_data) AS payloads, count(*) AS rows
FROM entity_log
GROUP BY entity_type, entity_href, event_moment
HAVING count(DISTINCT entity_data) > 1
