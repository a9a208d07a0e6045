"""Parse the venue's market listings into outcome tokens, active tokens and resolutions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions import tagged_json
from oddsguard.functions.binding import bind_once
from oddsguard.functions.numbers import lenient_double
from oddsguard.functions.text import coalesce_non_empty
from oddsguard.operators.relational import union_all
from oddsguard.schemas import TIMESTAMP, INT, LONG, RESOLUTION_SCHEMA, columns
from oddsguard.settings import WINNING_PRICE

# Listing payload fields. Two of them have both camelCase and snake_case variants.
_LISTING_FIELDS = (
    "conditionId",
    "condition_id",
    "clobTokenIds",
    "clob_token_ids",
    "outcomes",
    "outcomePrices",
)

# Partial aggregate over any subset of a token's closed listings. Rows for the same token can be merged.
SETTLEMENT_SCHEMA = columns(
    RESOLUTION_SCHEMA,
    first_closed_at=TIMESTAMP,
    last_fetched_at=TIMESTAMP,
    listing_id=LONG,
    position=INT,
    least_won=LONG,
    most_won=LONG,
)


def json_list(tagged: Column) -> Column:
    """Parse a JSON array, or a string encoding one, into an array of strings. Other values give an empty array."""
    array = F.coalesce(tagged_json.tag_scalars(tagged_json.string(tagged)), tagged)
    return F.coalesce(
        F.transform(bind_once(array, tagged_json.items), tagged_json.text), F.array()
    )


@cache
def _parse_listing() -> Column:
    """Parse the payload's market_id and zip its parallel arrays into `tokens`."""

    def build_listing(fields: Column) -> Column:
        preferred_ids = fields["clobTokenIds"]
        has_preferred_ids = (tagged_json.text(preferred_ids) != "") & (
            preferred_ids != "[]"
        )
        token_ids = F.when(has_preferred_ids, preferred_ids).otherwise(
            fields["clob_token_ids"]
        )
        lists = F.transform(
            F.array(token_ids, fields["outcomes"], fields["outcomePrices"]), json_list
        )
        names = ("asset_id", "outcome", "price")
        tokens = bind_once(
            lists,
            lambda arrays: F.arrays_zip(
                *(arrays[i].alias(n) for i, n in enumerate(names))
            ),
        )
        market_id = coalesce_non_empty(
            *(
                tagged_json.text(fields[name])
                for name in ("conditionId", "condition_id")
            )
        )
        return F.struct(market_id.alias("market_id"), tokens.alias("tokens"))

    return bind_once(
        tagged_json.parse_members(F.col("payload"), _LISTING_FIELDS), build_listing
    )


def explode_listing_tokens(
    listings: DataFrame, winning_price: float = WINNING_PRICE
) -> DataFrame:
    """Return one row per listing and token, with its market_id, position, outcome and price-based `won` flag."""
    won = F.when(lenient_double(F.col("token.price")) >= winning_price, 1).otherwise(0)
    return (
        listings.select("*", F.inline(F.array(_parse_listing())))
        .select("*", F.posexplode("tokens").alias("position", "token"))
        .filter(F.col("token.asset_id").isNotNull())
        .select("*", "token.asset_id", "token.outcome", won.cast("long").alias("won"))
        .drop("payload", "tokens", "token")
    )


def merge_settlements(partial_settlements: DataFrame) -> DataFrame:
    """Merge partial settlements into one row per token. Input order and duplicates do not affect the result."""
    negated_position = (-F.col("position")).alias("earlier")
    latest = F.max(
        F.struct(
            "last_fetched_at",
            "listing_id",
            negated_position,
            "market_id",
            "outcome",
            "won",
        )
    )
    return (
        partial_settlements.groupBy("asset_id")
        .agg(
            latest.alias("newest"),
            F.min("first_closed_at").alias("first_closed_at"),
            F.min("least_won").alias("least_won"),
            F.max("most_won").alias("most_won"),
        )
        .select("*", "newest.*", (-F.col("newest.earlier")).alias("position"))
        .select(*SETTLEMENT_SCHEMA.names)
    )


def extract_settlements(
    listings: DataFrame, winning_price: float = WINNING_PRICE
) -> DataFrame:
    """Return one SETTLEMENT_SCHEMA row per closed listing and token."""
    fetched_at = F.col("fetched_at")
    won = F.col("won")
    initial_state = {
        "first_closed_at": fetched_at,
        "last_fetched_at": fetched_at,
        "least_won": won,
        "most_won": won,
    }
    return (
        explode_listing_tokens(listings.filter("closed"), winning_price)
        .withColumns(initial_state)
        .select(*SETTLEMENT_SCHEMA.names)
    )


def settlements(listings: DataFrame, winning_price: float = WINNING_PRICE) -> DataFrame:
    """Return each token's settlement from its latest closed listing, breaking ties by highest listing_id."""
    return merge_settlements(extract_settlements(listings, winning_price))


def resolutions(listings: DataFrame, winning_price: float = WINNING_PRICE) -> DataFrame:
    """Return one win/loss row per token of a closed market. A market may have no winner."""
    return settlements(listings, winning_price).select(*RESOLUTION_SCHEMA.names)


def closings(listings: DataFrame) -> DataFrame:
    """Return when each resolved token was first listed as closed, and whether it won."""
    return settlements(listings).select(
        "asset_id", F.col("first_closed_at").alias("closed_at"), "won"
    )


def resolution_history(settlements_df: DataFrame) -> DataFrame:
    """Return resolutions with the time range of their listings and whether the venue ever revised the result."""
    was_revised = F.col("least_won") != F.col("most_won")
    return settlements_df.select(
        *RESOLUTION_SCHEMA.names,
        "first_closed_at",
        "last_fetched_at",
        was_revised.alias("was_revised")
    )


def active_tokens(listings: DataFrame, max_markets: int | None = None) -> DataFrame:
    """Return the feed's subscription list: tokens whose latest listing is active and not closed.

    For collectors with limited capacity, `max_markets` keeps only the tokens of the most recently listed markets.
    """
    is_open = (F.col("active") & ~F.col("closed")).alias("is_open")
    tokens = (
        explode_listing_tokens(listings)
        .groupBy("asset_id")
        .agg(
            F.max(F.struct("fetched_at", "listing_id", "market_id", is_open)).alias(
                "newest"
            )
        )
        .filter("newest.is_open")
        .select("asset_id", "newest.market_id", "newest.fetched_at")
    )
    if max_markets is None:
        return tokens
    by_market = tokens.filter(F.col("market_id").isNotNull()).groupBy("market_id")
    ranked_markets = by_market.agg(F.max("fetched_at").alias("listed_at")).orderBy(
        F.desc("listed_at"), "market_id"
    )
    return tokens.join(
        ranked_markets.limit(max_markets), "market_id", "left_semi"
    ).select(*tokens.columns)


def token_coverage(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Report whether each token appears in the listings, the events or both. Uses a union to avoid a join."""
    event_tokens = events.select("asset_id", "event_ts", F.lit(True).alias("is_event"))
    listed_tokens = explode_listing_tokens(listings).select(
        "asset_id", "closed", F.lit(True).alias("is_listing")
    )
    n_events = F.count("is_event")
    coverage = F.when(n_events == 0, "listed_only").when(
        F.count("is_listing") == 0, "events_only"
    )
    return (
        union_all([event_tokens, listed_tokens])
        .groupBy("asset_id")
        .agg(
            coverage.otherwise("both").alias("coverage"),
            (F.count_if("closed") > 0).alias("is_resolved"),
            n_events.alias("n_events"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
