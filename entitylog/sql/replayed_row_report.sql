-- Rows, distinct rows and replays per type.
WITH r AS (SELECT entity_type, count(*) AS rows FROM entity_log GROUP BY 1),
d AS (SELECT entity_type, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM entity_log) GROUP BY 1)
SELECT entity_type, rows, distinct_rows, rows - distinct_rows AS replayed FROM r JOIN d USING (entity_type)
