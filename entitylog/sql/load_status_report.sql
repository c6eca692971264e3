-- Per load run: newest valid time, valid rows, percent of announced rows, distinct types.
WITH v AS (
  SELECT * FROM (SELECT *, CASE
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(\+00:00)?')
      THEN try_strptime(regexp_replace(event_moment_text, '\+00:00$', ''), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
      THEN try_strptime(event_moment_text, '%Y-%m-%dT%H:%MZ')
    WHEN regexp_full_match(event_moment_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(event_moment_text, '%Y-%m-%d')
  END AS event_moment FROM incoming_records)
  WHERE entity_href IS NOT NULL AND entity_type IS NOT NULL AND event_moment IS NOT NULL),
a AS (SELECT load_id, max(event_moment) AS load_date, count(*) AS load_rows, count(DISTINCT entity_type) AS tables_qty
      FROM v GROUP BY load_id)
SELECT r.load_id, a.load_date, coalesce(a.load_rows, 0) AS load_rows,
       CASE WHEN r.expected_rows > 0 THEN CAST(floor(100 * coalesce(a.load_rows, 0) / r.expected_rows) AS INTEGER) END AS load_percent,
       CAST(coalesce(a.tables_qty, 0) AS INTEGER) AS tables_qty
FROM load_runs r LEFT JOIN a USING (load_id)
