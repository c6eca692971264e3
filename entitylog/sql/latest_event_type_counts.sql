-- Current entities per type and label of their latest version.
SELECT entity_type, event_type, count(*) AS entities FROM (
  SELECT * FROM entity_log
  QUALIFY row_number() OVER (
    PARTITION BY entity_type, entity_href
    ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST,
             entity_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1)
GROUP BY entity_type, event_type
