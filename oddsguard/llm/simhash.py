"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on segment popcounts.

Each 64-bit fingerprint is embedded as a point whose coordinates are the popcounts of its 32 segments. Flipping a bit
changes one coordinate by 1, so the Manhattan distance between points is a lower bound on their Hamming distance.

For Hamming distance d, the space is partitioned by d + 1 grids of cell width d + 1, each offset by 1 from the last.
A unit step crosses a cell boundary in exactly one grid. Points within distance d cross at most d boundaries, so they
share a cell in at least one grid and no match is missed. Within a cell, candidate pairs that pass the Manhattan bound
are verified by Hamming distance. Oversized cells are subdivided using the grids of another embedding.
"""

import random
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsguard.llm.corpus import (
    cast_id,
    limit_arrow_batch_size,
    stored,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from oddsguard.operators.components import connected_components
from oddsguard.operators.relational import union_all
from oddsguard.sources.workspace import one_file_per_core

HASH_SEED = 42

# Short segments give a tighter bound and more cells, so few cells need to be subdivided.
_BITS_PER_SEGMENT = 2
_N_EMBEDDINGS = 5
_SHINGLES_PER_BATCH = 2**16
_POINTS_PER_BATCH = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the fingerprint as a signed long. A bit is 1 if it is set in over half the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than `shingle_words`
    words forms a single shingle. Null text or text with no words has fingerprint zero.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        bit_counts = np.zeros(64, np.int64)
        n_shingles = 0
        shingles = zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(batch)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(text.as_py() or b"") for text in texts),
                "<i8",
            )
        )

    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return fingerprint_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 4096,
) -> DataFrame:
    """Return each row's doc_id, hex `fingerprint` and `component_id`, the smallest doc_id in its connected component.

    Fingerprints match if their Hamming distance is at most `max_distance`. They are deduplicated before the search,
    and pairwise comparison is limited to about `cell_size` points at a time, regardless of group size.

    Null, empty and very long texts are matched like any others. Matching uses only the text, so duplicate rows share
    a group, while rows that share only a doc_id may not. A group whose IDs are all null has a null component_id.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _compact_and_materialize(
        _assign_components(docs, shingle_words, max_distance, cell_size)
    )
    component_ids = _compact_and_materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return members.join(component_ids, "root").select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 4096,
) -> DataFrame:
    """Keep the full row with the smallest doc_id (nulls last) in each `find_near_duplicate_groups` group.

    Ties on doc_id are broken by a hash of the text, then by a hash of all columns.
    """
    members = _assign_components(docs, shingle_words, max_distance, cell_size)
    min_member = F.min(
        F.struct(F.col("doc_id").isNull(), F.struct("doc_id", "text_hash").alias("key"))
    )
    min_keys = members.groupBy("root").agg(min_member["key"].alias("key")).select("key")
    # The join reuses the window's shuffle of the texts only if both join keys have exactly the same type.
    keyed = wrap_rows(
        docs,
        key=F.struct(cast_id(), F.xxhash64(text_or_empty())).cast(
            min_keys.schema["key"].dataType
        ),
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = keyed.withColumn("copy", F.row_number().over(dedup_window)).filter(
        F.col("copy") == 1
    )
    return unwrap_rows(deduplicated.join(min_keys, "key"))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 4096
) -> DataFrame:
    """Return edges (`one`, `other`) over the distinct `bits` with the same components as the full match graph."""
    if not 0 <= max_distance < 64 or cell_size < 2:
        raise ValueError(
            "max_distance must be between 0 and 63, and cell_size at least 2"
        )

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["points"].values.to_numpy().view(np.uint64)
            points = _encode_unary_counts(bits)
            roots = np.arange(len(bits))
            for start, stop in pairwise(batch["points"].offsets.to_pylist()):
                roots[start:stop] = start + _find_cell_roots(
                    bits[start:stop], points[start:stop], max_distance
                )
            children = np.flatnonzero(roots != np.arange(len(bits)))
            yield pa.record_batch(
                {
                    "one": bits[children].view(np.int64),
                    "other": bits[roots[children]].view(np.int64),
                }
            )

    cells = _partition_into_cells(fingerprints, max_distance, cell_size)
    cell_points = cells.groupBy("cell").agg(
        F.sort_array(F.collect_list("bits")).alias("points")
    )
    return (
        cell_points.filter(F.size("points") > 1)
        .select("points")
        .mapInArrow(emit_edges, "one long, other long")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's doc_id, text hash, fingerprint `bits` and `root`, the fingerprint identifying its component."""
    bits = simhash(text_or_empty(), shingle_words).alias("bits")
    key_columns = cast_id().alias("doc_id"), F.xxhash64(text_or_empty()).alias(
        "text_hash"
    )
    hashed = stored(limit_arrow_batch_size(docs).select(*key_columns, bits))
    edges = find_spanning_edges(
        _compact_and_materialize(hashed.select("bits").distinct()),
        max_distance,
        cell_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "bits")
    return hashed.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )


def _compact_and_materialize(df: DataFrame) -> DataFrame:
    return stored(one_file_per_core(df))


def segment_counts(bits: Column, embedding: int = 0) -> list[Column]:
    """Return each segment's popcount. Embedding 0 groups adjacent bits; other embeddings permute the bits first."""
    positions = (
        random.Random(embedding).sample(range(64), 64) if embedding else range(64)
    )
    masks = (
        sum(1 << pos for pos in positions[i : i + _BITS_PER_SEGMENT])
        for i in range(0, 64, _BITS_PER_SEGMENT)
    )
    return [
        F.bit_count(bits.bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long")))
        for mask in masks
    ]


def _assign_grid_cells(
    points: DataFrame, embedding: int, max_distance: int
) -> DataFrame:
    """Replicate each point once per shifted grid and assign it to that grid's subcell of its current `cell`."""
    width = max_distance + 1
    shifted = points.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    )
    counts = enumerate(segment_counts(F.col("bits"), embedding))
    coordinates = (
        F.floor((count + F.col("shift") + axis) / width) for axis, count in counts
    )
    return shifted.select(
        "bits", F.xxhash64("cell", "shift", *coordinates).alias("cell")
    )


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (`bits`, `cell`) rows where matching fingerprints share a cell and no cell greatly exceeds `cell_size`."""
    points = fingerprints.select("bits", F.lit(0).alias("cell"))
    results = []
    for embedding in range(_N_EMBEDDINGS):
        points = _assign_grid_cells(points, embedding, max_distance)
        oversized = stored(
            points.groupBy("cell").count().filter(F.col("count") > cell_size)
        )
        # Subdividing replicates a cell's points once per grid, so prefer tiling unless it needs more tiles than grids.
        n_tiles = F.coalesce(F.ceil(2 * F.col("count") / cell_size), F.lit(1))
        should_subdivide = (n_tiles > max_distance + 1) & F.lit(
            embedding < _N_EMBEDDINGS - 1
        )
        results.append(
            _split_into_tile_pairs(
                points.join(oversized, "cell", "left").filter(~should_subdivide),
                n_tiles,
            )
        )
        if oversized.filter(should_subdivide).isEmpty():
            break
        points = stored(
            points.join(oversized.filter(should_subdivide), "cell", "left_semi")
        )
    return union_all(results)


def _split_into_tile_pairs(points: DataFrame, n_tiles: Column) -> DataFrame:
    """Hash each cell's points into tiles and create a cell per tile pair, so any two points still share a cell."""
    tile = F.pmod(F.xxhash64("bits"), n_tiles)
    exploded = points.withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    )
    return exploded.select(
        "bits",
        F.xxhash64("cell", F.least(tile, "tile"), F.greatest(tile, "tile")).alias(
            "cell"
        ),
    )


def _encode_unary_counts(bits: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary, so the popcount of two points' XOR is their Manhattan distance."""
    points, one = np.zeros_like(bits), np.uint64(1)
    for offset in np.arange(0, 64, _BITS_PER_SEGMENT, dtype=np.uint64):
        count = np.bitwise_count((bits >> offset) & np.uint64(2**_BITS_PER_SEGMENT - 1))
        points |= ((one << count) - one) << offset
    return points


def _find_cell_roots(
    bits: np.ndarray, points: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within the cell, using union-find."""
    roots = np.arange(len(bits))
    for start in range(0, len(bits), _POINTS_PER_BATCH):
        manhattan = np.bitwise_count(
            points[start : start + _POINTS_PER_BATCH, None] ^ points[start:]
        )
        left, right = np.add(
            np.divmod(np.flatnonzero(manhattan <= max_distance), len(bits) - start),
            start,
        )
        needs_merge = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        while (needs_merge := needs_merge & (roots[left] != roots[right])).any():
            edge_roots = roots[left[needs_merge]], roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
