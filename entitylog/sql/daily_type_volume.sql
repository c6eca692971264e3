-- Rows and distinct entities per type and UTC day.
SELECT entity_type, CAST(timezone('UTC', event_moment) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT entity_href) AS entities
FROM entity_log GROUP BY 1, 2
