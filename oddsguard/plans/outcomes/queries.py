"""The market catalogue and price calibration against resolved outcomes."""

from pyspark.sql import DataFrame, SparkSession

from oddsguard.jobs import marts
from oddsguard.jobs.incremental import ResolutionStore
from oddsguard.operators import bootstrap, calibration, listings, reports
from oddsguard.schemas import RESOLUTION_SCHEMA
from oddsguard.sources.captures import Captures
from oddsguard.sources.lake import Lake
from oddsguard.sources.workspace import new_temp_path
from oddsguard.streaming.replay import daily_loads


def discover_active_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's subscription list: the tokens of all markets that are currently active and not closed."""
    return listings.active_tokens(Captures(spark, data_dir).listings())


def settled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each closed listing into one row per token, giving the source data for the resolutions."""
    tokens = listings.explode_listing_tokens(
        Captures(spark, data_dir).listings().filter("closed")
    )
    return tokens.select(
        "listing_id", "fetched_at", "position", *RESOLUTION_SCHEMA.names
    )


def refresh_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a lake's resolutions zone with one win/loss row per token and read it back."""
    lake = Lake(spark, new_temp_path(spark, "lake"))
    marts.refresh_resolutions(lake, Captures(spark, data_dir).listings())
    return lake.resolutions.read()


def merge_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's closed listings into a stored table, tracking revised winners."""
    store = ResolutionStore(spark, new_temp_path(spark, "resolutions"))
    for batch_df in daily_loads(
        listings.extract_settlements(Captures(spark, data_dir).listings()),
        "last_fetched_at",
    ):
        store.merge(batch_df)
    return store.read()


def token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each token is listed, traded or both, and whether it is resolved."""
    captures = Captures(spark, data_dir)
    return listings.token_coverage(captures.events(), captures.listings())


def final_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last observed price of each asset, whether or not it is resolved."""
    return calibration.get_final_prices_from_events(Captures(spark, data_dir).events())


def calibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score of each resolved token's final price."""
    resolutions = listings.resolutions(Captures(spark, data_dir).listings())
    return calibration.calibration_scores(final_prices(spark, data_dir), resolutions)


def brier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Brier score over all resolved tokens."""
    return calibration.summarize_brier_scores(calibration_scores(spark, data_dir))


def brier_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean Brier score by resampling whole markets."""
    return bootstrap.bootstrap_brier_interval(calibration_scores(spark, data_dir))


def worst_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 tokens whose final price was furthest from the actual outcome."""
    return reports.worst_calibrated(calibration_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean final price with observed win rate across ten price bins."""
    return calibration.calibration_curve(calibration_scores(spark, data_dir))


def calibration_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores at fixed horizons before close to show how early prices predict the outcome."""
    captures = Captures(spark, data_dir)
    return calibration.calibration_by_horizon(
        captures.events(), listings.closings(captures.listings())
    )
