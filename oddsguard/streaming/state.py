"""Stateful aggregations per asset and per market, backed by Spark's state store.

A batch only accesses the state rows of the keys it contains. Rows are pre-aggregated before the shuffle, so even a
hot key with a third of all events sends only a few rows to its task. Executor-side functions are nested so that Spark
serializes them by value, which lets them run on executors without this package installed.
"""

import math
import operator
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from oddsguard.functions.ticks import tick_by_time_desc, traded_size
from oddsguard.functions.times import MICROS_PER_SECOND, SECONDS_PER_MINUTE, minute_of
from oddsguard.operators.volume import MOMENTS_SCHEMA
from oddsguard.operators.windows import WindowConfig
from oddsguard.schemas import DOUBLE, LONG, STRING, columns
from oddsguard.streaming.clock import WatermarkClock

# Each state row costs a Python call that takes milliseconds, so assets are hash-bucketed into shared rows.
# Changing this value breaks existing checkpoints.
ASSET_GROUPS = 2**12

# Two sets of parallel arrays: each asset with its moments, and each open minute with its asset and volume.
_VOLUME_STATE_SCHEMA = columns(
    assets=ArrayType(STRING),
    **{field.name: ArrayType(field.dataType) for field in MOMENTS_SCHEMA},
    open_assets=ArrayType(STRING),
    minutes=ArrayType(LONG),
    volumes=ArrayType(DOUBLE),
)
_CLOSED_MINUTE_SCHEMA = columns(
    MOMENTS_SCHEMA, asset_id=STRING, minute=LONG, volume=DOUBLE
)
_TICK_STATE_SCHEMA = "revision long, assets array<string>, orders array<long>, ids array<string>, prices array<double>"
_MARKET_TOTAL_SCHEMA = columns(
    market_id=STRING, revision=LONG, n_outcomes=LONG, newest=LONG, total=DOUBLE
)


def emit_closed_minutes(events: DataFrame, clock: WatermarkClock) -> DataFrame:
    """Emit each asset's non-null `volume` per minute as it closes, with the moments of its earlier minutes in `past`.

    An asset's state holds the five MOMENTS_SCHEMA values and the volumes of its open minutes. Assets are hashed into
    ASSET_GROUPS state rows, which bounds the Python calls per batch regardless of the number of assets. Use with append
    output mode.
    """
    output_columns = _CLOSED_MINUTE_SCHEMA.names

    def sum_volumes(ticks: pa.Table) -> pa.Table:
        keys = ticks.column_names[:-1]
        return (
            ticks.group_by(keys)
            .aggregate([("volume", "sum")])
            .select([*keys, "volume_sum"])
        )

    def transpose(rows: list[tuple], num_columns: int) -> list[list]:
        return [[row[index] for row in rows] for index in range(num_columns)]

    def update_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        initial_moments = (0, 0.0, 0.0, math.inf, -math.inf)
        state_arrays = tuple(state.getOption or ())
        moments_by_asset = {
            asset: moments for asset, *moments in zip(*state_arrays[:-3], strict=True)
        }
        volumes = {
            (asset, minute): volume
            for asset, minute, volume in zip(*state_arrays[-3:], strict=True)
        }
        for pdf in pdf_iter:
            column_values = (
                pdf[name].tolist() for name in ("asset_id", "minute", "volume")
            )
            for asset, minute, volume in zip(*column_values, strict=True):
                running_total = volumes.get((asset, minute))
                volumes[asset, minute] = (
                    running_total
                    if pd.isna(volume)
                    else (running_total or 0.0) + volume
                )
        watermark_ms = state.getCurrentWatermarkMs()
        closed_minutes = []
        open_minutes = []
        for (asset, minute), minute_volume in sorted(
            volumes.items(), key=lambda entry: entry[0][1]
        ):
            if (minute + SECONDS_PER_MINUTE) * 1000 > watermark_ms:
                open_minutes.append((asset, minute, minute_volume))
            elif minute_volume is not None:
                n, mean, variance, min_volume, max_volume = moments_by_asset.get(
                    asset, initial_moments
                )
                closed_minutes.append(
                    (
                        n,
                        mean,
                        variance,
                        min_volume,
                        max_volume,
                        asset,
                        minute,
                        minute_volume,
                    )
                )
                n, delta = n + 1, minute_volume - mean
                mean = mean + delta / n
                variance = (n - 1) / n * (variance + delta * delta / n)
                moments_by_asset[asset] = (
                    n,
                    mean,
                    variance,
                    min(min_volume, minute_volume),
                    max(max_volume, minute_volume),
                )
        baselines = [(asset, *moments) for asset, moments in moments_by_asset.items()]
        state.update(
            (
                *transpose(baselines, 1 + len(initial_moments)),
                *transpose(open_minutes, 3),
            )
        )
        if open_minutes:
            state.setTimeoutTimestamp(
                (min(minute for _, minute, _ in open_minutes) + SECONDS_PER_MINUTE)
                * 1000
                - 1
            )
        if closed_minutes:
            yield pd.DataFrame(closed_minutes, columns=output_columns)

    # Windows close and stop accepting events on minute boundaries, so timestamps can be truncated to the minute.
    minute_columns = (
        minute_of(name).alias(name) for name in ("event_ts", "received_at")
    )
    ticks = _partial_aggregate(
        events.select("asset_id", *minute_columns, traded_size().alias("volume")),
        sum_volumes,
    )
    on_time_df = clock.timely_windows(
        ticks,
        WindowConfig(SECONDS_PER_MINUTE, SECONDS_PER_MINUTE),
        events,
        F.array_max("value.groupState.minutes"),
    )
    # Event-time timeouts require a watermarked column, and pandas cannot represent timestamps beyond the year 2262.
    window_end = F.least(
        "window.end",
        F.timestamp_micros(F.lit(pd.Timestamp.max.value // 1000 - MICROS_PER_SECOND)),
    )
    grouped = on_time_df.select(
        F.coalesce(F.crc32("asset_id") % ASSET_GROUPS, F.lit(0)).alias("asset_group"),
        "asset_id",
        F.unix_seconds("window.start").alias("minute"),
        "volume",
        window_end.alias("end", metadata=on_time_df.schema["event_ts"].metadata),
    ).groupBy("asset_group")
    return (
        grouped.applyInPandasWithState(
            update_state,
            _CLOSED_MINUTE_SCHEMA,
            _VOLUME_STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("minute", F.timestamp_seconds("minute"))
        .select(
            "asset_id",
            "minute",
            "volume",
            F.struct(*MOMENTS_SCHEMA.names).alias("past"),
        )
    )


def emit_market_updates(events: DataFrame) -> DataFrame:
    """Emit `n_outcomes`, `last_event_ts` and the `total` of current prices whenever a market's state changes.

    Only markets with at least two outcomes are emitted. A market's state holds the latest tick for each of its assets,
    and its `revision` increments on every change. Use with update output mode.
    """
    output_columns = _MARKET_TOTAL_SCHEMA.names

    def get_latest_ticks(ticks: pa.Table) -> pa.Table:
        keys = ticks.column_names[:2]
        fields = ticks.column_names[2:]
        groups = ticks.sort_by([(name, "ascending") for name in fields]).group_by(
            keys, use_threads=False
        )
        return groups.aggregate([(name, "first") for name in fields]).select(
            keys + [f"{n}_first" for n in fields]
        )

    def update_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        revision, *state_arrays = state.getOption or (0,)
        previous_ticks = {
            asset: tick for asset, *tick in zip(*state_arrays, strict=True)
        }
        latest_ticks = dict(previous_ticks)
        for pdf in pdf_iter:
            for _, asset, *tick in pdf.itertuples(index=False, name=None):
                latest_ticks[asset] = min(tick, latest_ticks.get(asset, tick))
        if latest_ticks != previous_ticks:
            assets = sorted(latest_ticks)
            sort_keys, event_ids, prices = map(
                list, zip(*map(latest_ticks.get, assets), strict=True)
            )
            state.update((revision + 1, assets, sort_keys, event_ids, prices))
            if len(assets) > 1:
                # The built-in sum() uses compensated summation, so its result would differ from the batch detectors.
                total = reduce(operator.add, prices)
                yield pd.DataFrame(
                    [(*key, revision + 1, len(assets), -min(sort_keys), total)],
                    columns=output_columns,
                )

    non_null_df = events.dropna(
        subset=["market_id", "asset_id", "event_ts", "event_id", "price"]
    )
    ticks = non_null_df.withColumn("tick", tick_by_time_desc()).select(
        "market_id", "asset_id", "tick.*"
    )
    return (
        _partial_aggregate(ticks, get_latest_ticks)
        .groupBy("market_id")
        .applyInPandasWithState(
            update_state,
            _MARKET_TOTAL_SCHEMA,
            _TICK_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            "market_id",
            "revision",
            "n_outcomes",
            F.timestamp_micros("newest").alias("last_event_ts"),
            "total",
        )
    )


def _partial_aggregate(
    df: DataFrame, combine: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Pre-aggregate each Arrow batch without state or a shuffle, which the DataFrame API does not offer on streams."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine(pa.table(batch)).rename_columns(
                batch.schema.names
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())
