-- uses: normalize_feed
SELECT * EXCLUDE (source, event_type) FROM normalize_feed WHERE event_type = 'quote'
