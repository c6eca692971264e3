-- Per type, the sampled payload with most "key": occurrences; ties to the smallest rank.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY entity_type
     ORDER BY event_moment DESC NULLS LAST, entity_data DESC NULLS LAST, entity_id DESC NULLS LAST,
              event_type DESC NULLS LAST, entity_href DESC NULLS LAST) AS rank
  FROM entity_log),
k AS (SELECT *, CAST(len(regexp_extract_all(coalesce(entity_data, ''), '"([^"]*)":')) AS INTEGER) AS key_count
      FROM s WHERE rank <= 999)
SELECT entity_type, entity_data, key_count FROM k
QUALIFY row_number() OVER (PARTITION BY entity_type ORDER BY key_count DESC, rank ASC) = 1
