-- Refused incoming records with the first failing check.
SELECT load_id, seq, arrived_at, reason FROM (
  SELECT load_id, seq, arrived_at,
    CASE WHEN entity_href IS NULL THEN 'missing_href'
         WHEN entity_type IS NULL THEN 'missing_type'
         WHEN (CASE
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?')
      THEN try_strptime(regexp_replace(event_moment_text, '\+00:00$', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(event_moment_text, '%Y-%m-%dT%H:%MZ')
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(event_moment_text, '%Y-%m-%d')
  END) IS NULL THEN 'bad_moment' END AS reason
  FROM incoming_records)
WHERE reason IS NOT NULL
