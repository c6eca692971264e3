-- State at 2024-07-01 00:00:00 UTC: newest version among those not after the moment.
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment
FROM entity_log
WHERE event_moment <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (
  PARTITION BY entity_type, entity_href
  ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST,
           entity_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1
