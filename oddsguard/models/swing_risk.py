"""Early-warning model that predicts the probability of an asset's price swinging in the next minute."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.numbers import finite
from oddsguard.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    seconds_between,
    add_seconds,
)
from oddsguard.models.logistic import Logistic, fit_logistic
from oddsguard.operators.bars import is_swing
from oddsguard.schemas import BAR_KEY_SCHEMA
from oddsguard.settings import SWING_THRESHOLD

FEATURES = (
    "price_range",
    "log_range",
    "is_flat",
    "is_swing",
    "log_previous_range",
    "log_usual_range",
    "log_move",
    "log_silence",
    "log_ticks",
    "log_volume",
)

# Roughly one price increment, added to avoid log(0) for minutes with no price movement.
_MIN_PRICE_MOVE = 0.005
_L2_PENALTY = 1e-3
_TOLERANCE = 1e-4


def build_swing_examples(
    bars: DataFrame, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Build FEATURES for each bar followed by another one minute later, labelled by whether that next bar `swung`.

    Features use only the current and earlier bars, so there is no look-ahead. Risk is not monotonic in the
    price range: many swings follow either a single tick after inactivity or a move that has just started.
    """
    asset_window = Window.partitionBy("market_id", "asset_id").orderBy("minute")
    price_range = F.col("price_range")

    def smoothed_log(price_move: Column) -> Column:
        return F.log(F.coalesce(price_move, F.lit(0.0)) + _MIN_PRICE_MOVE)

    has_next_bar = F.lead("minute").over(asset_window) == add_seconds(
        "minute", SECONDS_PER_MINUTE
    )
    gap_seconds = F.coalesce(
        seconds_between(F.lag("minute").over(asset_window), "minute"),
        F.lit(SECONDS_PER_DAY),
    )
    return bars.select(
        *BAR_KEY_SCHEMA.names,
        F.when(has_next_bar, F.lead(is_swing(threshold)).over(asset_window)).alias(
            "swung"
        ),
        price_range,
        smoothed_log(price_range).alias("log_range"),
        (price_range == 0).cast("double").alias("is_flat"),
        is_swing(threshold).cast("double").alias("is_swing"),
        smoothed_log(F.lag(price_range).over(asset_window)).alias("log_previous_range"),
        smoothed_log(F.avg(price_range).over(asset_window)).alias("log_usual_range"),
        smoothed_log(
            F.abs(F.col("last_price") - F.lag("last_price").over(asset_window))
        ).alias("log_move"),
        F.log(gap_seconds).alias("log_silence"),
        F.log("ticks").alias("log_ticks"),
        F.coalesce(finite(F.log1p("volume")), F.lit(0.0)).alias("log_volume"),
    ).filter(F.col("swung").isNotNull())


def fit_swing_risk(examples: DataFrame) -> Logistic:
    return fit_logistic(
        examples, FEATURES, label="swung", penalty=_L2_PENALTY, tolerance=_TOLERANCE
    )


def evaluate_swing_risk(
    examples: DataFrame, model: Logistic
) -> dict[str, float | None]:
    """Compute ROC AUC for the model and for a baseline that scores each bar by its price range.

    Both AUCs are None unless the examples contain both classes.
    """
    n_examples, n_swings = examples.agg(F.count("*"), F.count_if("swung")).first()

    def compute_auc(score: Column) -> float | None:
        if not 0 < n_swings < n_examples:
            return None
        scored = examples.select(
            score.alias("rawPrediction"), F.col("swung").cast("double").alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(scored)

    return {
        "n_examples": n_examples,
        "n_swings": n_swings,
        "roc_area": compute_auc(model.probability()),
        "roc_area_of_range": compute_auc(F.col("price_range")),
    }
