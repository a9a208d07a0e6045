SELECT record_id, make_timestamp(epoch_us(received_at)) AS received_at, payload,
       CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', json(payload), NULL) END AS object
FROM event_topic
