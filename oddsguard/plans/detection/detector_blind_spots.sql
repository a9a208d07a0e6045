-- uses: ticks, minute_bars, scored_bars
WITH spiked_prices AS (
    SELECT market_id, asset_id, minute, price FROM ticks
    UNION ALL
    SELECT market_id, asset_id, minute, least(98e-2, last_price + 25e-2 * unnest([1, 2, 3, 4])) FROM minute_bars
), burst_histories AS (
    -- Each bar beside its asset's whole history, in which it alone has the burst.
    SELECT trial.*, coalesce(trial.volume, 0) + 4800 AS planted,
           if(other.market_id = trial.market_id AND other.minute = trial.minute, planted, other.volume) AS in_history
    FROM scored_bars AS trial JOIN minute_bars AS other USING (asset_id)
), trials(market_id, scenario, n_bars, flagged_before, flagged_after) AS (
    SELECT market_id, 'price_spike', 1, price_range >= 15e-2, max(price) - min(price) >= 15e-2
    FROM minute_bars JOIN spiked_prices USING (market_id, asset_id, minute)
    GROUP BY market_id, asset_id, minute, price_range
    UNION ALL
    SELECT market_id, 'volume_burst', 1, coalesce(z >= 3 - 1e-9, false),
           count(*) >= 6 AND max(in_history) > min(in_history)
           AND (planted - mean(in_history)) / stddev_pop(in_history) >= 3 - 1e-9
    FROM burst_histories
    GROUP BY market_id, asset_id, minute, z, planted
    UNION ALL
    SELECT market_id, 'incoherence', count(*),
           count(*) >= 2 AND abs(list_reduce(list(last_price ORDER BY asset_id), lambda a, b: a + b) - 1) > 3e-2,
           count(*) >= 2
           AND abs(list_reduce(list(least(98e-2, last_price + 15e-2) ORDER BY asset_id), lambda a, b: a + b) - 1) > 3e-2
    FROM minute_bars
    GROUP BY market_id, minute
)
SELECT market_id, scenario, sum(if(flagged_before, 0, n_bars))::BIGINT AS n_trials,
       sum(if(NOT flagged_before AND flagged_after, n_bars, 0))::BIGINT AS n_caught,
       n_caught / nullif(n_trials, 0) AS recall
FROM trials
GROUP BY market_id, scenario
