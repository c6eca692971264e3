-- Entities per type by their number of distinct versions.
SELECT entity_type, versions, count(*) AS entities FROM (
  SELECT entity_type, entity_href, count(*) AS versions
  FROM (SELECT DISTINCT * FROM entity_log) GROUP BY entity_type, entity_href)
GROUP BY entity_type, versions
