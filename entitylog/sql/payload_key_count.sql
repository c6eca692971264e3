-- Occurrences of "key": in the payload text, at any depth.
SELECT entity_type, entity_href, event_moment,
       CAST(len(regexp_extract_all(coalesce(entity_data, ''), '"([^"]*)":')) AS INTEGER) AS key_count
FROM entity_log
