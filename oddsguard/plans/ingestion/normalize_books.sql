-- uses: normalize_feed
SELECT * EXCLUDE (change_pos, source, event_type, size, side) FROM normalize_feed WHERE event_type = 'book'
