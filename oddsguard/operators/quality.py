"""Data quality checks on whole tables. All checks on a table run in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oddsguard.operators.relational import union_all
from oddsguard.schemas import EVENT_TYPES, RECONCILIATION_STATUSES


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. A row fails when `fails` is true, so nulls fail only `not_null`."""

    column: str
    name: str
    fails: Callable[[Column], Column]

    def failures(self) -> Column:
        return F.count_if(self.fails(F.col(self.column)))

    def result(self, model: str, n_rows: int, failures: int) -> Row:
        """Build a `quality_report` row from precomputed row and failure counts."""
        labels = {"model": model, "column_name": self.column, "check_name": self.name}
        return Row(**labels, n_rows=n_rows, failures=failures, passed=failures == 0)


def not_null(column: str) -> Check:
    return Check(column, "not_null", F.isnull)


def accepted_range(column: str, min_value: float, max_value: float) -> Check:
    return Check(
        column, "accepted_range", lambda value: ~value.between(min_value, max_value)
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    return Check(column, "accepted_values", lambda value: ~value.isin(*values))


EVENT_CHECKS = (
    not_null("event_id"),
    not_null("price"),
    accepted_range("price", 0.0, 1.0),
    accepted_values("event_type", EVENT_TYPES),
)

# Checks that every mart build must pass, keyed by model.
BUILD_CHECKS = {
    "stage_events": EVENT_CHECKS,
    "minute_bars": (not_null("last_price"), accepted_range("last_price", 0.0, 1.0)),
    "market_coherence": (not_null("is_incoherent"),),
    "reconcile_stream_batch": (
        accepted_values("reconciliation_status", RECONCILIATION_STATUSES),
    ),
    "calibration_scores": (accepted_range("brier_score", 0.0, 1.0),),
}


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return the failure count for each check, optionally grouped by the `by` columns. An empty table passes."""

    def build_result(check: Check) -> Column:
        failures = check.failures()
        return F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("n_rows"),
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )

    results = df.groupBy(*by).agg(F.array(*map(build_result, checks)).alias("results"))
    return results.select(*by, F.inline("results"))


def quality_report(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]] = BUILD_CHECKS,
) -> DataFrame:
    """Run each model's checks and union the results."""
    return union_all(
        run_checks(models[name], model_checks).select(F.lit(name).alias("model"), "*")
        for name, model_checks in checks.items()
    )
