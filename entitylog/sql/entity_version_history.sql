-- Distinct versions numbered oldest first, each valid until the next one starts.
WITH d AS (SELECT DISTINCT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM entity_log),
n AS (
  SELECT *, row_number() OVER w AS version_no, lead(event_moment) OVER w AS valid_to,
         count(*) OVER (PARTITION BY entity_type, entity_href) AS n
  FROM d
  WINDOW w AS (PARTITION BY entity_type, entity_href
               ORDER BY event_moment ASC NULLS FIRST, entity_data ASC NULLS FIRST,
                        entity_id ASC NULLS FIRST, event_type ASC NULLS FIRST))
SELECT entity_type, entity_href, CAST(version_no AS INTEGER) AS version_no, entity_id, entity_data, event_type,
       event_moment AS valid_from, valid_to, version_no = n AS is_latest
FROM n
