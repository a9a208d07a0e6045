-- uses: frame_messages, json_kinds
WITH objects AS (
    SELECT coalesce(message_type, 'None') AS message_type, message, received_at,
           count(*) OVER (PARTITION BY coalesce(message_type, 'None')) AS n_of_type
    FROM frame_messages
    WHERE json_type(message) = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(message)) AS field, unnest(json_type(message, '$.*')) AS type_name FROM objects
)
SELECT message_type, field, json_kind, count(*) AS n_messages, count(*) / max(n_of_type) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields JOIN json_kinds USING (type_name)
GROUP BY ALL
