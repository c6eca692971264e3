-- Rows, entities and moment range per type.
SELECT entity_type, count(*) AS rows, count(DISTINCT entity_href) AS entities,
       min(event_moment) AS first_moment, max(event_moment) AS last_moment
FROM entity_log GROUP BY entity_type
