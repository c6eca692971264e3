-- Latest state of entities whose newest version is after 2024-12-01 00:00:00 UTC.
SELECT * FROM (
  SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment
  FROM entity_log
  QUALIFY row_number() OVER (
    PARTITION BY entity_type, entity_href
    ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST,
             entity_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1)
WHERE event_moment > TIMESTAMPTZ '2024-12-01 00:00:00+00'
