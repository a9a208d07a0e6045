"""Audit raw venue messages before normalisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions import tagged_json, typed_json
from oddsguard.functions.binding import bind_once, once
from oddsguard.functions.numbers import lenient_double
from oddsguard.functions.text import format_nullable
from oddsguard.operators.frames import BOOKS, PRICE_LEVELS_TYPE, get_book_levels
from oddsguard.operators.relational import salted_join
from oddsguard.schemas import STRING, columns
from oddsguard.sources.workspace import materialize

_BOOK_SCHEMA = columns(
    event_type=STRING,
    asset_id=STRING,
    bids=PRICE_LEVELS_TYPE,
    buys=PRICE_LEVELS_TYPE,
    asks=PRICE_LEVELS_TYPE,
    sells=PRICE_LEVELS_TYPE,
)


def profile_message_fields(frames: DataFrame) -> DataFrame:
    """Profile the top-level fields of each message type: JSON type, frequency, and first and last seen times."""

    def describe_field(entry: Column) -> Column:
        return F.struct(
            entry["key"].alias("field"),
            tagged_json.kind(entry["value"]).alias("json_kind"),
        )

    def parse_messages(frame: Column) -> Column:
        return F.transform(
            F.coalesce(tagged_json.items(frame), F.array(frame)), tagged_json.entries
        )

    event_type = F.get(
        F.filter("entries", lambda entry: entry["key"] == "event_type"), 0
    )["value"]
    # Append one null-field row per message to count the messages of each type in the same pass.
    fields = F.array_append(F.transform("entries", describe_field), F.lit(None))
    counts = materialize(
        frames.withColumn(
            "entries",
            F.explode(
                bind_once(tagged_json.tag_scalars(F.col("frame")), parse_messages)
            ),
        )
        .withColumn(
            "message_type", format_nullable(bind_once(event_type, tagged_json.text))
        )
        .select("message_type", "received_at", F.inline(fields))
        .groupBy("message_type", "field", "json_kind")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    is_total = F.col("field").isNull()
    totals = counts.filter(is_total).select(
        "message_type", F.col("n_messages").alias("n_of_type")
    )
    return salted_join(
        counts.filter(~is_total), totals, "message_type", spread_by=["field"]
    ).select(
        "message_type",
        "field",
        "json_kind",
        "n_messages",
        (F.col("n_messages") / F.col("n_of_type")).alias("share"),
        "first_seen",
        "last_seen",
    )


def audit_top_of_book(frames: DataFrame) -> DataFrame:
    """Check whether each order book is crossed and whether its first bid, used as the event price, is the best bid."""
    book = F.col("book")

    def extract_prices(field_name: str, alias: str) -> Column:
        return F.coalesce(
            F.transform(
                get_book_levels(book, field_name, alias)["price"], lenient_double
            ),
            F.array(),
        )

    first_bid = F.get("bids", 0)
    best_bid = F.array_max("bids")
    best_ask = F.array_min("asks")
    messages = F.posexplode(
        typed_json.parse_objects(F.col("frame"), _BOOK_SCHEMA)
    ).alias("message_pos", "book")
    return (
        frames.select("frame_id", messages)
        .filter(book["event_type"] == BOOKS.name)
        .select(
            "*",
            once(
                bids=extract_prices("bids", "buys"),
                asks=extract_prices("asks", "sells"),
            ),
        )
        .select(
            "frame_id",
            "message_pos",
            "book.asset_id",
            F.size(F.array_compact("bids")).alias("n_bids"),
            F.size(F.array_compact("asks")).alias("n_asks"),
            first_bid.alias("first_bid"),
            best_bid.alias("best_bid"),
            best_ask.alias("best_ask"),
            (first_bid == best_bid).alias("first_is_best"),
            (best_bid > best_ask).alias("is_crossed"),
        )
    )
