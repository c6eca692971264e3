-- Valid incoming records as envelopes, values unchanged.
SELECT entity_href, entity_id, entity_type, entity_data, event_type, event_moment FROM (
  SELECT *, CASE
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?')
      THEN try_strptime(regexp_replace(event_moment_text, '\+00:00$', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(event_moment_text, '%Y-%m-%dT%H:%MZ')
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(event_moment_text, '%Y-%m-%d')
  END AS event_moment FROM incoming_records)
WHERE entity_href IS NOT NULL AND entity_type IS NOT NULL AND event_moment IS NOT NULL
