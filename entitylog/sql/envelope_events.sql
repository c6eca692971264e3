-- Events as entity versions of their user.
SELECT 'user/' || CAST(user_id AS VARCHAR) AS entity_href, CAST(event_id AS VARCHAR) AS entity_id,
       event_type AS entity_type, coalesce(props, 'null') AS entity_data, CAST(NULL AS VARCHAR) AS event_type,
       ts AS event_moment
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
