WITH framed AS (
    SELECT frame_id, make_timestamp(epoch_us(received_at)) AS received_at,
           if(json_type(frame) = 'ARRAY', json_extract(frame, '$[*]'), [json(frame)]) AS messages
    FROM (SELECT * REPLACE (if(json_valid(frame), frame, '[]') AS frame) FROM venue_frames)
), listed AS (
    SELECT frame_id, received_at, (generate_subscripts(messages, 1) - 1)::INT AS message_pos,
           coalesce(unnest(messages), 'null'::JSON) AS message
    FROM framed
)
SELECT *, message ->> '$.event_type' AS message_type FROM listed
