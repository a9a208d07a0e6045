-- uses: merge_resolutions
SELECT market_id, asset_id, outcome, won FROM merge_resolutions
