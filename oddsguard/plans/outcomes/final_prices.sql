-- uses: minute_bars
SELECT asset_id, first(last_price ORDER BY minute DESC, market_id) AS final_price FROM minute_bars GROUP BY ALL
