"""Shared helpers for the corpus operators: table I/O, the word pattern, and preserving the caller's columns."""

from contextlib import AbstractContextManager
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsguard.session import setting
from oddsguard.sources.workspace import write_aside

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_sql(name: str) -> str:
    """Load a DuckDB statement from this package's `sql` directory."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def cast_id(column: str = "doc_id") -> Column:
    return F.col(column).cast("long")


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` (0 or 1) per doc_id, dropping null ids, invalid labels and ids with conflicting labels."""
    valid_labels = labels.select(
        cast_id().alias("doc_id"), F.col(column).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def wrap_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add the working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unwrap_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the `row` struct and append the result columns, which replace input columns of the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *result_columns,
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to 4 MB for the rest of the session, unless a size is already configured.

    Text data fills Spark's default 64 MB batches, which the JVM and Python then each hold off-heap.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "4m"))
    return df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete each write's shuffle files as soon as it finishes, without waiting for garbage collection."""
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a table in shared storage, which survives executor loss and has size statistics."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return write_aside(rows)
