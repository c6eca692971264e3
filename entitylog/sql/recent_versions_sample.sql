-- Each type's 999 newest log rows, ranked.
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_type
     ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST, entity_id DESC NULLS LAST,
              event_type DESC NULLS LAST, entity_href DESC NULLS LAST) AS rank
  FROM entity_log)
WHERE rank <= 999
