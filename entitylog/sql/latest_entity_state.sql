-- Newest version per (type, href): greatest moment, then data, id, event_type (NULL lowest).
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment
FROM entity_log
QUALIFY row_number() OVER (
  PARTITION BY entity_type, entity_href
  ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST,
           entity_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1
