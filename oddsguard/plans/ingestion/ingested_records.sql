-- uses: normalize_feed, frame_messages
-- Ingestion passes on a date without a clock, and the stream's check reads it as midnight.
SELECT NULL::BIGINT AS record_id, received_at, NULL::VARCHAR AS payload,
       normalize_feed.* REPLACE (
           coalesce(event_ts, try_cast(regexp_extract(message ->> '$.timestamp', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP))
           AS event_ts)
FROM normalize_feed JOIN frame_messages USING (frame_id, message_pos)
