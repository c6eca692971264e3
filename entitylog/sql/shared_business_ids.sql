-- Business ids (not NULL, not the text None) carried by more than one href of a type.
SELECT entity_type, entity_id, count(DISTINCT entity_href) AS entities
FROM entity_log
WHERE entity_id IS NOT NULL AND entity_id <> 'None'
GROUP BY entity_type, entity_id
HAVING count(DISTINCT entity_href) > 1
