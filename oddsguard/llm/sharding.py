"""Sharding by a weighted hash tree of regions, racks and shards, with built-in functions only.

At each level, every child draws an exponential waiting time from a hash of the row's key and its own name, at a
rate equal to its weight. The row descends into the earliest, as in CRUSH (Weil and others, 2006). A draw depends
on no other child, so a change of weight moves rows only into, out of or within the subtrees that it touches.

A layout can reserve *vacant* shards. A subtree whose earliest shard is vacant waits on for its earliest shard in
use. Since waiting times have no memory, shares stay exactly proportional to the weights in use. And since filling
a vacancy changes no weight, it takes rows only into the new shard.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.functions.binding import once
from oddsguard.llm.corpus import unwrap_rows, wrap_rows

# Slots are numbered in about this many hash buckets, whose offsets are the only broadcast.
SLOT_BUCKETS = 2**16

_LEVELS = 3


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def uniform_layout(
    n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Equal shards 0 to n - 1 that fill rack after rack. The rest of the last region is vacant.

    From any count to the next, rows move only into the new shard.
    """
    per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            f"region-{number // per_region}",
            f"rack-{number // shards_per_rack}",
            number,
            vacant=number >= n_shards,
        )
        for number in range(-(-n_shards // per_region) * per_region)
    ]


class _LayoutTree:
    """A layout as a tree. A node is its path: (), (region,), (region, rack) or (region, rack, number)."""

    def __init__(self, layout: Sequence[Shard], key: Column) -> None:
        if len({shard.number for shard in layout}) < len(layout) or not all(
            shard.weight > 0 for shard in layout
        ):
            raise ValueError("shards need distinct numbers and positive weights")
        if all(shard.vacant for shard in layout):
            raise ValueError("a layout needs a shard that is not vacant")
        self._key = key.cast("string")
        self._shards: dict[tuple, list[Shard]] = defaultdict(list)
        self._children: dict[tuple, list[tuple]] = defaultdict(list)
        for shard in sorted(layout):
            for depth in range(_LEVELS + 1):
                self._shards[shard[:depth]].append(shard)
        for node in filter(None, self._shards):
            self._children[node[:-1]].append(node)
        in_use = (
            node
            for node, shards in self._shards.items()
            if not all(shard.vacant for shard in shards)
        )
        self._index = {node: index for index, node in enumerate(in_use)}

    def descend(self) -> Column:
        """The region, rack and shard that the key reaches. A row draws only for the children along its way."""
        entries = [
            [self._entry(child) for child in self._in_use(node)] for node in self._index
        ]
        fields = "index int, name string, weight double, region string, rack string, shard int"
        children = F.from_json(
            F.lit(json.dumps(entries)), f"array<array<struct<{fields}>>>"
        )

        def arrival(child: Column) -> Column:
            delay = F.when(F.lit(False), 0.0)
            for node in filter(self._has_vacancy, filter(None, self._index)):
                delay = delay.when(
                    child["index"] == self._index[node], self._delay(node)
                )
            time = self._draw(child["name"], child["weight"]) + delay.otherwise(0.0)
            return F.struct(time.alias("time"), child.alias("child"))

        reached = F.struct(F.lit(0).alias("index"))
        for _ in range(_LEVELS):
            reached = F.array_min(
                F.transform(F.get(children, reached["index"]), arrival)
            )["child"]
        return reached

    def _entry(self, node: tuple) -> dict:
        path = dict(zip(("region", "rack", "shard"), node, strict=False))
        return {
            "index": self._index[node],
            "name": json.dumps(node),
            "weight": self._weight(node),
            **path,
        }

    def _in_use(self, node: tuple) -> list[tuple]:
        return [child for child in self._children[node] if child in self._index]

    def _has_vacancy(self, node: tuple) -> bool:
        return any(shard.vacant for shard in self._shards[node])

    def _weight(self, node: tuple) -> float:
        return float(sum(shard.weight for shard in self._shards[node]))

    def _draw(self, name: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(self._key, name), 11) + 1) / float(
            2**53
        )
        return -F.log(uniform) / weight

    def _delay(self, node: tuple) -> Column:
        """How long after the node's earliest shard its earliest shard in use arrives."""
        draws = {
            child: self._draw(F.lit(json.dumps(child)), F.lit(self._weight(child)))
            for child in self._children[node]
        }
        arrivals = [
            (
                draws[child] + self._delay(child)
                if self._has_vacancy(child)
                else draws[child]
            )
            for child in self._in_use(node)
        ]
        return F.array_min(F.array(*arrivals)) - F.array_min(F.array(*draws.values()))


def compute_shard_id(key: Column, layout: Sequence[Shard]) -> Column:
    """The number of the key's shard. Nothing but the key, as text, and the layout decides it."""
    return _LayoutTree(layout, key).descend()["shard"]


def assign_shards(
    rows: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add or replace `region`, `rack`, `shard`, and `slot`, which numbers the rows of a shard from 0 without gaps.

    Slots follow a hash of the whole row, which shuffles the shard. They are counted in many buckets per shard, so no
    task sorts a whole shard, nor all rows of a frequent key. The rows are read twice and shuffled once.

    Every row is returned, whatever the length of its texts, and an empty table stays empty. Rows with equal keys,
    null included, share a shard. Repeated rows get neighbouring slots.
    """
    n_buckets = max(SLOT_BUCKETS // max(len(layout), 1), 1)
    place = _LayoutTree(layout, F.col("key")).descend()
    draw = F.xxhash64(F.col("row").cast("string"))
    drawn = wrap_rows(rows, key=F.col(key).cast("string")).select(
        "*", once(place=place, draw=draw)
    )
    bucket = F.pmod("draw", F.lit(n_buckets)).alias("bucket")
    placed = drawn.select(
        "row", "key", "draw", "place.region", "place.rack", "place.shard", bucket
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col(
        "count"
    )
    offsets = (
        placed.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", before.alias("offset"))
    )
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("draw", "key")
    numbered = placed.join(F.broadcast(offsets), ["shard", "bucket"])
    numbered = numbered.withColumn(
        "slot", F.col("offset") + F.row_number().over(in_bucket) - 1
    )
    return unwrap_rows(numbered, "region", "rack", "shard", "slot")


def write_shards(
    rows: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the rows and their slots to the new folder `path`, as Parquet under region=/rack=/shard=."""
    sharded = assign_shards(rows, layout, key).hint("rebalance", "shard")
    sharded.write.partitionBy("region", "rack", "shard").parquet(path)
