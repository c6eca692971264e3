-- Current entities whose newest version is more than 90 days before the log's newest moment.
WITH latest AS (
  SELECT * FROM entity_log
  QUALIFY row_number() OVER (
    PARTITION BY entity_type, entity_href
    ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST,
             entity_id DESC NULLS LAST, event_type DESC NULLS LAST) = 1),
ref AS (SELECT max(event_moment) AS newest FROM entity_log)
SELECT entity_type, entity_href, event_moment,
       CAST(floor((epoch_us(newest) - epoch_us(event_moment)) / 86400000000) AS INTEGER) AS age_days
FROM latest, ref
WHERE event_moment < newest - INTERVAL 90 DAYS
