-- uses: normalize_feed
SELECT coalesce(asset_id, '') AS record_key, * EXCLUDE (frame_id, message_pos, change_pos) FROM normalize_feed
