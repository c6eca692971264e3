-- Each user's latest purchase event with props.k as text.
SELECT 'user/' || user_id AS entity_href, CAST(event_id AS VARCHAR) AS entity_id,
       ts AS event_moment, json_extract_string(props, '$.k') AS k
FROM events
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, props DESC NULLS LAST, CAST(event_id AS VARCHAR) DESC NULLS LAST) = 1
