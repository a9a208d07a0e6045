"""Cluster assets by trading behaviour so that thresholds can be set per peer group.

Uses k-means with exact sums, initialised from equal-sized activity buckets instead of random points. The
clusters are therefore never worse than those buckets, and do not depend on a seed or on how the rows are
partitioned. MLlib's k-means offers neither guarantee.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.ticks import is_trade
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.relational import with_row_index
from oddsguard.sources.workspace import cached

FEATURES = ("log_events", "trade_share", "mean_range")

# Training converges once at most this fraction of assets would be reassigned.
_CONVERGENCE_FRACTION = 0.01
# Centres are computed in fixed point, with this many units per standard deviation.
_FIXED_POINT_SCALE = 2.0**24

Centres = list[list[float]]


def _exact_mean(values: Column) -> Column:
    """Compute a mean that is independent of row order and exact when all values are equal."""
    mean = F.sum(values.cast("decimal(28,18)")).cast("double") / F.count(values)
    return F.least(F.greatest(mean, F.min(values)), F.max(values))


def build_bars_with_trade_counts(events: DataFrame) -> DataFrame:
    return minute_bars(events, F.count_if(is_trade()).alias("trades"))


def build_trading_profiles(bars: DataFrame) -> DataFrame:
    """Aggregate `build_bars_with_trade_counts` output into per-asset FEATURES: activity, trade share, mean range."""
    return bars.groupBy("asset_id").agg(
        F.log(F.sum("ticks")).alias("log_events"),
        (F.sum("trades") / F.sum("ticks")).alias("trade_share"),
        _exact_mean(F.col("price_range")).alias("mean_range"),
    )


@dataclass(frozen=True)
class PeerGroupModel:
    """The mean and standard deviation of each feature, and the cluster centres in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: Centres

    def point(self) -> Column:
        feature_stats = zip(FEATURES, self.means, self.deviations, strict=True)
        return F.array(
            *(
                (F.col(name) - mean) / std if std else F.lit(0.0)
                for name, mean, std in feature_stats
            )
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        points = profiles.withColumn("point", self.point())
        return points.withColumn(
            "peer_group", _nearest_centre_index(_squared_distances(self.centres))
        ).drop("point")


def _squared_distances(centres: Centres) -> Column:
    """Return the squared distance from `point` to each centre.

    A single SQL expression is much faster to build than the equivalent Column objects.
    """
    squares = (
        [f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)]
        for centre in centres
    )
    return F.expr(f"array({', '.join(map(' + '.join, squares))})").cast("array<double>")


def _nearest_centre_index(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_scaler(profiles: DataFrame) -> tuple[int, PeerGroupModel]:
    n_assets, *means = profiles.agg(
        F.count("*"), *(_exact_mean(F.col(name)) for name in FEATURES)
    ).first()
    squares = (
        (F.col(name) - mean) ** 2 for name, mean in zip(FEATURES, means, strict=True)
    )
    stddevs = profiles.agg(*(F.sqrt(_exact_mean(square)) for square in squares)).first()
    return n_assets, PeerGroupModel(means, list(stddevs), centres=[])


def _mean_point() -> Column:
    """Compute the centroid. Faster than `_exact_mean`, as standardised values are small enough to sum as integers."""

    def fixed_point_mean(values: Column) -> Column:
        total = F.sum(F.rint(values * _FIXED_POINT_SCALE).cast("long"))
        return F.least(
            F.greatest(total / F.count("*") / _FIXED_POINT_SCALE, F.min(values)),
            F.max(values),
        )

    return F.array(
        *(fixed_point_mean(F.col("point")[axis]) for axis in range(len(FEATURES)))
    ).alias("mean")


def _init_centres(points: DataFrame, n_assets: int, n_groups: int) -> Centres:
    bucket_size, remainder = divmod(n_assets, n_groups)
    starts = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(n_groups)
    ]
    bucket = sum((F.col("position") >= start).cast("int") for start in starts)
    return [
        mean for _, mean in sorted(points.groupBy(bucket).agg(_mean_point()).collect())
    ]


def _find_farthest_point(points: DataFrame, centres: Centres) -> list[float] | None:
    """Return the point farthest from its nearest centre, to reseed an empty cluster, or None if all are centres."""
    distance = F.array_min(_squared_distances(centres))
    row = points.filter(distance > 0).orderBy(distance.desc(), "point").first()
    return row and row.point


def _run_kmeans(
    points: DataFrame, centres: Centres, n_groups: int, max_reassigned: float
) -> Centres:
    """Run Lloyd's algorithm. Each iteration is a single aggregation that returns one row per cluster.

    Returns centres for which one more iteration would reassign at most `max_reassigned` assets.
    """
    mean = _mean_point()
    prev_centres: Centres = []
    while True:
        group = _nearest_centre_index(_squared_distances(centres))
        n_reassigned = F.count_if(
            ~group.eqNullSafe(_nearest_centre_index(_squared_distances(prev_centres)))
        ).alias("moves")
        group_stats = sorted(
            points.groupBy(group.alias("group")).agg(mean, n_reassigned).collect()
        )
        active_centres = [centres[row.group] for row in group_stats]
        if len(active_centres) < n_groups and (
            farthest := _find_farthest_point(points, centres)
        ):
            prev_centres, centres = [], [*active_centres, farthest]
        elif sum(row.moves for row in group_stats) > max_reassigned:
            prev_centres, centres = active_centres, [row.mean for row in group_stats]
        else:
            return prev_centres


def fit_peer_groups(profiles: DataFrame, n_groups: int = 4) -> PeerGroupModel:
    """Fit `n_groups` non-empty clusters, or one per distinct profile if there are fewer."""
    n_assets, scaler = _fit_scaler(profiles)
    if not n_assets:
        return scaler
    indexed = with_row_index(profiles, "log_events", "asset_id")
    with cached(indexed.select("position", scaler.point().alias("point"))) as points:
        initial_centres = _init_centres(points, n_assets, n_groups)
        return replace(
            scaler,
            centres=_run_kmeans(
                points, initial_centres, n_groups, _CONVERGENCE_FRACTION * n_assets
            ),
        )
