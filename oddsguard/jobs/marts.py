"""The batch side: refresh resolutions, rebuild and test the marts, and publish them for the dashboard."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from oddsguard.operators import reports
from oddsguard.operators.bars import minute_bars
from oddsguard.operators.calibration import calibration_scores, get_final_prices
from oddsguard.operators.checking import to_staging_view
from oddsguard.operators.coherence import market_coherence
from oddsguard.operators.listings import resolutions
from oddsguard.operators.quality import BUILD_CHECKS, EVENT_CHECKS, quality_report
from oddsguard.operators.reconciliation import reconcile, reconciliation_counts
from oddsguard.operators.volume import volume_anomalies
from oddsguard.settings import DEFAULT_THRESHOLDS, WINNING_PRICE, Thresholds
from oddsguard.sources.lake import Lake, Marts
from oddsguard.sources.table import Change

log = logging.getLogger(__name__)

STAGING_VIEW = "stage_events"

# The marts read by the dashboard. Only these are exported from the lake.
PUBLISHED_MARTS = (
    "ingest_summary",
    "dead_letter_reasons",
    "market_coherence",
    "reconcile_stream_batch",
    "calibration_scores",
)


class BuildFailed(RuntimeError):
    """Raised when data quality checks fail. The existing marts are left unchanged."""

    def __init__(self, failed: list[Row]) -> None:
        self.failed = failed
        details = (
            f"{r.model}.{r.column_name} {r.check_name} ({r.failures} of {r.n_rows} rows)"
            for r in failed
        )
        super().__init__("data tests failed: " + "; ".join(details))


def refresh_resolutions(
    lake: Lake, listings: DataFrame, winning_price: float = WINNING_PRICE
) -> None:
    """Overwrite the resolutions zone. A failed run leaves the previous snapshot in place."""
    lake.resolutions.replace(resolutions(listings, winning_price))


def _build_marts_from_bars(
    lake: Lake, bars: DataFrame, thresholds: Thresholds
) -> dict[str, DataFrame]:
    dlq = lake.dlq.read()
    flagged = lake.flagged.read()
    return {
        "market_coherence": market_coherence(bars, thresholds.coherence_tolerance),
        "volume_anomalies": volume_anomalies(bars, thresholds.volume_z),
        "calibration_scores": calibration_scores(
            get_final_prices(bars), lake.resolutions.read()
        ),
        "reconcile_stream_batch": reconcile(flagged, bars, thresholds.swing_range),
        "ingest_summary": reports.lake_validation_summary(bars, dlq),
        "dead_letter_reasons": reports.dead_letter_reasons(dlq),
        "recent_flags": reports.recent_flags(flagged),
    }


def _write_staged_bars(lake: Lake, change: Change) -> list[Row]:
    """Stage the minute bars and return the event check results, which are computed in the same aggregation."""
    events = to_staging_view(lake.valid.read())
    events.createOrReplaceTempView(STAGING_VIEW)
    checks = {f"failures_{index}": check for index, check in enumerate(EVENT_CHECKS)}
    bars = minute_bars(
        events, *(check.failures().alias(name) for name, check in checks.items())
    )
    totals = Observation()
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("ticks", *checks)
    )
    change.replace({lake.marts["minute_bars"]: bars.observe(totals, *sum_exprs)})
    return [
        check.result(STAGING_VIEW, totals.get["ticks"], totals.get[name])
        for name, check in checks.items()
    ]


def build_marts(
    lake: Lake, thresholds: Thresholds = DEFAULT_THRESHOLDS, skip: Collection[str] = ()
) -> list[Row]:
    """Rebuild the bars and all derived marts not in `skip`, and return the data quality check results.

    The valid zone is scanned once to build the bars, and the derived marts are written concurrently from the staged
    bars. All checks run before a single commit replaces the existing marts. Missing zones are treated as empty.
    """
    marts, change = lake.marts, Change(lake.marts)
    results = _write_staged_bars(lake, change)
    derived_marts = _build_marts_from_bars(
        lake, change.draft(marts["minute_bars"]).read(), thresholds
    )
    change.replace(
        {marts[name]: df for name, df in derived_marts.items() if name not in skip}
    )

    checks = {
        name: mart_checks
        for name, mart_checks in BUILD_CHECKS.items()
        if name not in (STAGING_VIEW, *skip)
    }
    results += quality_report(
        {name: change.draft(marts[name]).read() for name in checks}, checks
    ).collect()
    if failed := [result for result in results if not result.passed]:
        raise BuildFailed(failed)
    change.commit()
    return results


def publish_marts(
    source: Marts, serving: Marts, names: Collection[str] = PUBLISHED_MARTS
) -> dict[str, str]:
    """Export marts to `serving/<name>` as plain Parquet and return each mart's status: 'exported' or 'skipped'.

    Each export overwrites the previous one. A mart that was never built is skipped, and its previous export, if
    any, continues to be served.
    """
    statuses = {
        name: "exported" if source[name].exists() else "skipped" for name in names
    }
    if skipped := [name for name in names if statuses[name] == "skipped"]:
        log.warning("not built, and so not published: %s", ", ".join(skipped))
    Change(serving).replace(
        {serving[name]: source[name].read() for name in names if name not in skipped}
    ).commit()
    return statuses


def run_batch_cycle(
    lake: Lake,
    serving: Marts,
    read_listings: Callable[[], DataFrame],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run one end-to-end batch cycle and return the row count per reconciliation status.

    A failure to read the catalogue only logs a warning, so that it does not block dashboard updates. A failed build
    raises before anything is published.
    """
    try:
        refresh_resolutions(lake, read_listings())
    except Exception as error:
        log.warning(
            "could not refresh resolutions, going on with the stored ones: %s", error
        )
    build_marts(lake, thresholds)
    publish_marts(lake.marts, serving)
    return reconciliation_counts(lake.marts["reconcile_stream_batch"].read())


def get_serving_health(serving: Marts) -> DataFrame:
    """Compute the dashboard's health KPIs from the published marts only. Unavailable marts are treated as empty."""
    return reports.health_kpis(
        serving["ingest_summary"].read(),
        serving["market_coherence"].read(),
        serving["reconcile_stream_batch"].read(),
    )
