from oddsguard.operators import listings
from tests.builders import ABSENT, at, make_listing, make_listings_df
from tests.comparison import collect_rows


def collect_resolutions(spark, rows, *column_names):
    return collect_rows(
        listings.resolutions(make_listings_df(spark, rows)), "asset_id", *column_names
    )


def test_winning_token_requires_finite_price_of_at_least_99_cents(spark):
    prices = ["0.99", 1, "0.989", "NaN", "Infinity", "x", None]
    rows = [
        make_listing(
            1, clobTokenIds=list("abcdefgh"), outcomePrices=prices, outcomes='["first"]'
        )
    ]
    losing_rows = [(token, 0, None) for token in "cdefgh"]
    assert collect_resolutions(spark, rows, "won", "outcome") == [
        ("a", 1, "first"),
        ("b", 1, None),
        *losing_rows,
    ]


def test_falls_back_to_snake_case_field_only_when_camel_case_field_is_empty(spark):
    camel_case_values = {
        "a": ABSENT,
        "b": None,
        "c": "",
        "d": [],
        "e": "[]",
        "f": "junk",
        "g": {"x": 1},
    }
    rows = [
        make_listing(n, clobTokenIds=value, clob_token_ids=[token])
        for n, (token, value) in enumerate(camel_case_values.items())
    ]
    assert collect_resolutions(spark, rows) == [("a",), ("b",), ("c",), ("d",)]


def test_large_numeric_token_ids_keep_precision_and_nulls_keep_position(spark):
    rows = [make_listing(1, clobTokenIds=f" [null, {10**76 + 1}]")]
    assert collect_resolutions(spark, rows, "outcome") == [(str(10**76 + 1), "No")]


def test_resolution_prefers_latest_fetch_then_highest_listing_id_then_first_position(
    spark,
):
    rows = [
        make_listing(9, 0, conditionId="early"),
        make_listing(2, 60, conditionId="low"),
        make_listing(
            3,
            60,
            conditionId=None,
            clobTokenIds=["yes", "yes"],
            outcomePrices=["0", "1"],
        ),
        make_listing(4, 120, closed=False),
    ]
    history_df = listings.resolution_history(
        listings.settlements(make_listings_df(spark, rows))
    )
    assert collect_rows(history_df.filter("asset_id = 'yes'")) == [
        (None, "yes", "Yes", 0, at(0), at(60), True)
    ]


def test_active_tokens_use_latest_listing_per_token(spark):
    rows = [
        make_listing(
            1,
            0,
            closed=False,
            conditionId="old",
            clobTokenIds=["closes", "unknown", "stays"],
        ),
        make_listing(2, 60, clobTokenIds=["closes"]),
        make_listing(3, 60, closed=None, clobTokenIds=["unknown"]),
        make_listing(4, 120, closed=False, conditionId="new", clobTokenIds=["x", "y"]),
    ]
    listings_df = make_listings_df(spark, rows)
    assert collect_rows(listings.active_tokens(listings_df), "asset_id") == [
        ("stays",),
        ("x",),
        ("y",),
    ]
    assert collect_rows(listings.active_tokens(listings_df, max_markets=1)) == [
        ("x", "new", at(120)),
        ("y", "new", at(120)),
    ]
