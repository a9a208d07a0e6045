"""Cluster bootstrap confidence interval for the mean Brier score.

Token outcomes within a market are correlated, so the market is the resampling unit. Markets are
hash-partitioned into blocks of bounded size. A multinomial draw allocates each resample's draws across
blocks, and each block is then sampled in its own task. This is exactly equivalent to sampling with
replacement, and shuffles only one row per block and resample.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsguard.operators.calibration import BRIER_SCALE, scaled_brier_score
from oddsguard.operators.relational import union_all
from oddsguard.sources.workspace import materialize


def _bootstrap_means(
    groups: DataFrame, n_resamples: int, seed: int, block_size: int
) -> DataFrame:
    n_groups = groups.count()
    n_blocks = n_groups // block_size + 1
    blocked_groups = groups.select(
        F.pmod(F.xxhash64("group"), F.lit(n_blocks)).alias("block"), "n_tokens", "units"
    )
    block_counts = np.zeros(n_blocks)
    for block_id, count in blocked_groups.groupBy("block").count().collect():
        block_counts[block_id] = count

    def resample_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_id = int(block_pdf["block"].iloc[0])
        values = block_pdf.sort_values(["units", "n_tokens"])[
            ["units", "n_tokens"]
        ].to_numpy()
        # All tasks seed allocation_rng identically, so they agree on the number of draws per block.
        allocation_rng = np.random.default_rng([seed])
        block_rng = np.random.default_rng([seed, block_id + 1])
        totals = np.zeros((n_resamples, 2), dtype=np.int64)
        for i in range(n_resamples):
            n_draws = allocation_rng.multinomial(n_groups, block_counts / n_groups)[
                block_id
            ]
            totals[i] = (
                np.bincount(
                    block_rng.integers(len(values), size=n_draws), minlength=len(values)
                )
                @ values
            )
        return pd.DataFrame(
            {
                "resample": range(n_resamples),
                "units": totals[:, 0],
                "n_tokens": totals[:, 1],
            }
        )

    return (
        blocked_groups.groupBy("block")
        .applyInPandas(resample_block, "resample long, units long, n_tokens long")
        .groupBy("resample")
        .agg((F.sum("units") / F.sum("n_tokens") / BRIER_SCALE).alias("mean"))
    )


def bootstrap_brier_interval(
    scores: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
    block_size: int = 100_000,
) -> DataFrame:
    """Return one row with the mean Brier score and its percentile bootstrap interval.

    A token with a null market_id is resampled as its own group.
    """
    group_key = F.struct(
        "market_id", F.when(F.col("market_id").isNull(), F.col("asset_id"))
    ).alias("group")
    groups = materialize(
        scores.groupBy(group_key).agg(
            F.count("*").alias("n_tokens"), F.sum(scaled_brier_score()).alias("units")
        )
    )
    estimate = groups.agg(
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.count("*").alias("n_groups"),
        (F.sum("units") / F.sum("n_tokens") / BRIER_SCALE).alias("mean_brier"),
    )
    tail_prob = (1 - confidence) / 2
    interval = _bootstrap_means(groups, n_resamples, seed, block_size).agg(
        F.percentile("mean", tail_prob).alias("ci_low"),
        F.percentile("mean", 1 - tail_prob).alias("ci_high"),
    )
    combined = union_all([estimate, interval])
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
