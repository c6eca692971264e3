-- Per load run: received, repeated, quarantined and loaded records.
WITH c AS (
  SELECT load_id, seq,
    entity_href IS NOT NULL AND entity_type IS NOT NULL AND (CASE
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?')
      THEN try_strptime(regexp_replace(event_moment_text, '\+00:00$', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(event_moment_text, '%Y-%m-%dT%H:%MZ')
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(event_moment_text, '%Y-%m-%d')
  END) IS NOT NULL AS ok
  FROM incoming_records),
a AS (SELECT load_id, count(*) AS received, count(DISTINCT seq) AS dseq,
             count(*) FILTER (WHERE NOT ok) AS quarantined, count(*) FILTER (WHERE ok) AS loaded
      FROM c GROUP BY load_id)
SELECT r.load_id, coalesce(received, 0) AS received, coalesce(received, 0) - coalesce(dseq, 0) AS copies,
       coalesce(quarantined, 0) AS quarantined, coalesce(loaded, 0) AS loaded, r.expected_rows
FROM load_runs r LEFT JOIN a USING (load_id)
