import random

import pytest

from oddsguard.operators import linking
from oddsguard.operators.components import connected_components
from oddsguard.operators.linking import linked_market_groups
from tests.builders import at, table
from tests.comparison import collect_rows


def swing_bars(spark, minutes_by_market: dict[str, set[int]]):
    rows = [
        (market, at(60 * minute), 0.2)
        for market, minutes in minutes_by_market.items()
        for minute in minutes
    ]
    return table(spark, rows, "market_id string, minute timestamp, price_range double")


def brute_force_links(
    minutes_by_market: dict[str, set[int]], min_shared: int
) -> list[tuple]:
    neighbors = {
        a: {
            b
            for b in minutes_by_market
            if a != b and len(minutes_by_market[a] & minutes_by_market[b]) >= min_shared
        }
        for a in minutes_by_market
    }
    rows = []
    for market in sorted(minutes_by_market):
        component = {market}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        rows.append(
            (
                market,
                len(minutes_by_market[market]),
                len(neighbors[market]),
                min(component),
                len(component),
            )
        )
    return rows


@pytest.mark.parametrize(("min_shared", "short_profile"), [(3, 6), (1, 3), (2, 0)])
def test_links_and_groups_match_brute_force(spark, min_shared, short_profile):
    rng = random.Random(min_shared)
    minutes_by_market = {}
    for i in range(120):
        start = 30 * rng.randrange(6)
        minutes_by_market[f"m{i}"] = set(
            rng.sample(range(start, start + 20), rng.choice([1, 2, 3, 4, 5, 6, 7, 12]))
        )
    minutes_by_market |= {
        f"copy-of-{market}": minutes_by_market[market] | {1000 + n}
        for n, market in enumerate(list(minutes_by_market)[:15])
    }
    groups_df = linked_market_groups(
        swing_bars(spark, minutes_by_market), min_shared, short_profile=short_profile
    )
    assert collect_rows(groups_df) == brute_force_links(minutes_by_market, min_shared)


def test_swings_shared_by_all_markets_do_not_cause_join_explosion(spark):
    n_markets = 20_000
    minutes_by_market = {f"m{i:05d}": {0, 1, 2, 10 + i // 2} for i in range(n_markets)}
    groups_df = (
        linked_market_groups(swing_bars(spark, minutes_by_market))
        .drop("market_id")
        .distinct()
    )
    assert collect_rows(groups_df) == [(4, n_markets - 1, "m00000", n_markets)]


def test_long_and_short_profiles_link_without_pairwise_edges(spark, monkeypatch):
    short_profiles = {f"s{i:04d}": {0, 1, 2, 100 + i // 2} for i in range(4000)}
    long_profiles = {f"l{i:02d}": {*range(12), 20 + i // 2} for i in range(60)}
    captured_edge_dfs = []
    monkeypatch.setattr(
        linking,
        "connected_components",
        lambda edges_df: captured_edge_dfs.append(edges_df)
        or connected_components(edges_df),
    )
    groups_df = (
        linked_market_groups(swing_bars(spark, short_profiles | long_profiles))
        .drop("market_id")
        .distinct()
    )
    assert collect_rows(groups_df) == [(4, 4059, "l00", 4060), (13, 4059, "l00", 4060)]
    assert captured_edge_dfs[0].count() < 2030 + 30 * 30


def test_long_chain_forms_single_connected_component(spark):
    chain_length = 20_000
    chain_edges = [(node, node + 1) for node in range(chain_length)]
    edges_df = table(spark, [*chain_edges, (-2, -1), (-5, -5)], "a int, b int")
    assert collect_rows(connected_components(edges_df)) == [
        (-1, -2),
        *((node + 1, 0) for node in range(chain_length)),
    ]
