-- Five entities with most log rows per type; ties by href ascending.
SELECT entity_type, CAST(rank AS INTEGER) AS rank, entity_href, versions FROM (
  SELECT entity_type, entity_href, count(*) AS versions,
         row_number() OVER (PARTITION BY entity_type ORDER BY count(*) DESC, entity_href ASC) AS rank
  FROM entity_log GROUP BY entity_type, entity_href)
WHERE rank <= 5
