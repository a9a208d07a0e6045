"""Find groups of markets whose prices repeatedly swing in the same minutes.

A self-join on minute would be quadratic whenever news moves many markets at once. To avoid it:

* Minutes in which only one market swung are dropped. Markets with identical remaining minutes are
  deduplicated into one *profile*.
* Most profiles are short. Their subsets of minutes are enumerated, and inclusion-exclusion over each
  subset's support (the number of markets containing it, column `crowd`) gives exact link counts.
  Profiles that share a subset are connected as a star graph.
* Long profiles have too many subsets to enumerate. They are matched only against the subsets of short
  profiles, which avoids pairwise long-short comparisons.
* Long profiles are matched to each other with a set-similarity join. Each probe skips as many of its
  most frequent minutes as possible without missing a match (prefix filtering; Chaudhuri et al., 2006).
"""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions.times import SECONDS_PER_MINUTE
from oddsguard.operators.bars import is_swing
from oddsguard.operators.components import connected_components
from oddsguard.operators.relational import salted_join, union_all
from oddsguard.settings import SWING_THRESHOLD
from oddsguard.sources.workspace import materialize, write_aside

# Profiles up to this length have at most 2^10 subsets each and are linked without a pairwise join.
MAX_SHORT_PROFILE_LENGTH = 10


def _build_swing_profiles(bars: DataFrame, threshold: float) -> DataFrame:
    """Return each market's swing minute count and the minutes it shares with other markets, least frequent first.

    The array is bounded: it holds at most one small integer per calendar minute.
    """
    minute = F.floor(F.unix_seconds("minute") / SECONDS_PER_MINUTE).alias("minute")
    swings = materialize(
        bars.filter(is_swing(threshold)).select("market_id", minute).distinct()
    )
    minute_support = swings.groupBy("minute").agg(F.count("*").alias("crowd"))
    shared_minutes = F.sort_array(
        F.collect_list(F.when(F.col("crowd") > 1, F.struct("crowd", "minute")))
    )
    return (
        salted_join(swings, minute_support, "minute", spread_by=["market_id"])
        .groupBy("market_id")
        .agg(
            F.count("*").alias("swing_minutes"),
            shared_minutes["minute"].alias("minutes"),
        )
    )


def _explode_subsets(short: DataFrame) -> DataFrame:
    """Explode each profile into one row per non-empty `subset` of its minutes."""
    with_masks = short.withColumn(
        "mask",
        F.explode(F.sequence(F.lit(1), F.pow(2, F.size("minutes")).cast("int") - 1)),
    )
    subset = F.filter("minutes", lambda minute, index: F.bit_get("mask", index) == 1)
    return with_masks.select("profile", "n_markets", subset.alias("subset"))


def _find_contained_subsets(long: DataFrame, subsets: DataFrame) -> DataFrame:
    """Return one row per long profile and each subset in `subsets` that it contains.

    `subsets` is downward closed, so candidates are extended one minute at a time by joining two matches that
    differ only in their last minute (Apriori; Agrawal and Srikant, 1994).
    """
    empty_prefix = F.slice("minutes", 1, 0).alias("stem")
    candidates = long.select(
        "profile",
        "n_markets",
        empty_prefix,
        F.posexplode("minutes").alias("place", "minute"),
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        extended = candidates.withColumn(
            "subset", F.array_append("stem", F.col("minute"))
        )
        matched = write_aside(
            extended.join(
                subsets.filter(F.size("subset") == len(levels) + 1),
                "subset",
                "left_semi",
            )
        )
        prefixes = matched.select(
            "profile", "stem", "subset", F.col("place").alias("last_place")
        )
        candidates = prefixes.join(matched.drop("subset"), ["profile", "stem"]).filter(
            F.col("place") > F.col("last_place")
        )
        candidates = candidates.select(
            "profile", "n_markets", F.col("subset").alias("stem"), "place", "minute"
        )
        levels.append(matched)
    return union_all(levels).select("profile", "n_markets", "subset")


def _link_short_profiles(
    short: DataFrame, long: DataFrame, min_shared: int, max_short_length: int
) -> DataFrame:
    """Build edges between short profiles and all others via shared subsets of at least `min_shared` minutes.

    A market that shares m minutes counts towards the support of C(m, j) subsets of size j. The
    inclusion-exclusion weights make these counts sum to 1 for every m >= `min_shared`.
    """
    weights = [
        (
            (-1) ** (size - min_shared) * comb(size - 1, min_shared - 1)
            if size >= min_shared
            else 0
        )
        for size in range(max_short_length + 1)
    ]
    subsets = _explode_subsets(short)
    is_long = F.col("is_long").isNotNull()
    memberships = union_all(
        [
            subsets,
            _find_contained_subsets(long, subsets).withColumn("is_long", F.lit(True)),
        ]
    )
    memberships = memberships.filter(F.size("subset") >= min_shared)
    subset_support = memberships.groupBy("subset").agg(
        F.sum("n_markets").alias("crowd"),
        F.sum(F.when(~is_long, F.col("n_markets"))).alias("short_crowd"),
        F.min("profile").alias("partner"),
        F.count("*").alias("n"),
    )
    n_other_markets = F.when(is_long, F.col("short_crowd")).otherwise(
        F.col("crowd") - F.col("n_markets")
    )
    return salted_join(
        memberships,
        subset_support.filter(F.col("n") > 1),
        "subset",
        spread_by=["profile"],
    ).select(
        "profile",
        "partner",
        (F.get(F.lit(weights), F.size("subset")) * n_other_markets).alias("reach"),
    )


def _link_long_profiles(profiles: DataFrame, min_shared: int) -> DataFrame:
    """Build edges in both directions between long profiles that share at least `min_shared` minutes.

    Shared minutes are counted with joins to avoid copying a large array to every candidate pair.
    """
    length = F.size("minutes")
    profile_key = F.struct(length.alias("length"), "profile", "n_markets")
    prefix_length = length - (min_shared - 1)
    postings = profiles.select(
        profile_key.alias("owner"), F.explode("minutes").alias("minute")
    )
    probes = profiles.select(
        profile_key.alias("seeker"),
        F.slice("minutes", prefix_length + 1, min_shared - 1).alias("skipped"),
        F.explode(F.slice("minutes", 1, prefix_length)).alias("minute"),
    )
    links = (
        salted_join(postings, probes, "minute", spread_by=["owner"])
        .filter(F.col("owner") < F.col("seeker"))
        .groupBy("owner", "seeker", "skipped")
        .agg(F.count("*").alias("n_found"))
        .withColumn("minute", F.explode_outer("skipped"))
        .join(
            postings.withColumn("also_shared", F.lit(True)), ["owner", "minute"], "left"
        )
        .groupBy("owner", "seeker")
        .agg((F.max("n_found") + F.count("also_shared")).alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
    )

    def build_edge(src: Column, dst: Column) -> Column:
        return F.struct(
            src["profile"].alias("profile"),
            dst["profile"].alias("partner"),
            dst["n_markets"].alias("reach"),
        )

    posting_key = F.col("owner")
    probe_key = F.col("seeker")
    return links.select(
        F.inline(
            F.array(
                build_edge(posting_key, probe_key), build_edge(probe_key, posting_key)
            )
        )
    )


def linked_market_groups(
    bars: DataFrame,
    min_shared: int = 3,
    threshold: float = SWING_THRESHOLD,
    short_profile: int = MAX_SHORT_PROFILE_LENGTH,
) -> DataFrame:
    """Return the direct link count and group (connected component) of each market with a price swing.

    Two markets are linked if they share at least `min_shared` swing minutes. A group's ID is its smallest
    market_id. `short_profile` is the length cutoff between two exact algorithms and does not affect the result.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    markets = materialize(_build_swing_profiles(bars, threshold))
    profiles = materialize(
        markets.filter(F.size("minutes") >= min_shared)
        .groupBy("minutes")
        .agg(F.min("market_id").alias("profile"), F.count("*").alias("n_markets"))
    )
    # Each edge connects `profile` to `partner` and adds `reach` to the profile's count of linked markets.
    short = profiles.filter(F.size("minutes") <= short_profile)
    long = profiles.filter(F.size("minutes") > short_profile)
    edges = materialize(
        _link_short_profiles(short, long, min_shared, short_profile)
        .unionByName(_link_long_profiles(long, min_shared))
        .groupBy("profile", "partner")
        .agg(F.sum("reach").alias("reach"))
    )
    roots = connected_components(edges.select("profile", "partner")).withColumnRenamed(
        "node", "profile"
    )
    profile_groups = (
        profiles.join(
            edges.groupBy("profile").agg(F.sum("reach").alias("reach")),
            "profile",
            "left",
        )
        .join(roots, "profile", "left")
        .select(
            "minutes",
            "n_markets",
            (F.coalesce("reach", F.lit(0)) + F.col("n_markets") - 1).alias("n_links"),
            F.coalesce("root", "profile").alias("group_id"),
        )
    )
    group_sizes = profile_groups.groupBy("group_id").agg(
        F.sum("n_markets").alias("group_size")
    )
    with_group_size = salted_join(
        profile_groups, group_sizes, "group_id", spread_by=["minutes"]
    )
    return salted_join(
        markets, with_group_size, "minutes", spread_by=["market_id"], how="left"
    ).select(
        "market_id",
        "swing_minutes",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "market_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
