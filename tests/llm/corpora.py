"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta ri vo be da é ß ñu pe go ha".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "\x00 \x1f \x85 \xa0 \u2028",
    "😀 日本語 İǅ e\u0301\r\n\n",
]
# Column names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "row key count label x bucket offset place step stratum bits root copy variant draw weight prefix cell n col salt"
).split()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences and paragraphs of random synthetic words."""
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).rstrip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(rng, n_words).split()
    corruptions = (
        " ".join(word + rng.choice(["###", "$$$", " |"]) for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:5] for _ in range(n_words // 5)),
    )
    return rng.choice(corruptions)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", num_partitions)


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, an ID with two texts, and null and extreme IDs."""
    rng = random.Random(first_id)
    duplicate_text = prose(rng, 40)
    shared_text = prose(rng, 40)
    return [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 60_000)], first_id),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-4, f"{shared_text} {prose(rng, 60)}"),
        (-4, f"{prose(rng, 60)} {shared_text} {duplicate_text}"),
        (None, duplicate_text),
        (None, prose(rng, 30)),
        (None, None),
        (-(2**63), prose(rng, 30)),
        (2**63 - 2, shared_text),
    ]


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in (*CLASHING_NAMES, "a.b", *extra_names)}
    )


def assert_clashing_columns_kept(df: DataFrame) -> None:
    assert set(collect_multiset(df, *CLASHING_NAMES, "`a.b`")) == {
        tuple(f"my {name}" for name in (*CLASHING_NAMES, "a.b"))
    }


def collect_multiset(df: DataFrame, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("EvalPython", "InPandas", "InArrow", "CartesianProduct")
    )
