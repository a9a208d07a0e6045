"""Derive deduplication decisions from a suffix array and convert them to byte spans.

A *decision* applies to one document's suffixes in the range [`start`, `stop`). A `fate` of 0 marks them for removal.
A positive `fate` is a back-reference: the distance to an earlier match in that document, whose outcome they inherit.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsguard.llm.arrays import changes, release_memory, find_runs
from oddsguard.llm.suffix_segments import ANCHOR_BYTES, Segments
from oddsguard.llm.suffix_sort import sort_suffixes

DECISION_COLUMNS = ["doc_id", "variant", "start", "stop", "fate"]
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_REMOVED, _UNDECIDED, _REPEATED_ROW = 0, -1, -2
_SUFFIXES_PER_SORT = 2**17


def deduplicate_suffixes(
    table: pa.Table, length: int
) -> tuple[pa.RecordBatch, pa.Table]:
    """Return decisions for the duplicate suffixes in the table, and segments for the remaining suffixes."""
    anchors = Segments(table).anchor_hashes()
    anchor_order = np.argsort(anchors)
    _, group_sizes = find_runs(changes(anchors[anchor_order]))
    # A segment with a unique anchor produces only single-suffix buckets, which need no sorting.
    is_unique = np.empty(len(table), bool)
    is_unique[anchor_order] = np.repeat(group_sizes == 1, group_sizes)
    candidates = np.flatnonzero(~is_unique)
    sort_keys = (
        table[name].to_numpy()[candidates] for name in ("start", "variant", "doc_id")
    )
    candidates = candidates[np.lexsort((*sort_keys, anchors[candidates]))]
    segments = Segments(table.take(candidates))
    release_memory()

    outcomes = _classify_suffixes(segments, anchors[candidates], length)
    first_suffix = np.cumsum(segments.n_suffixes) - segments.n_suffixes
    is_run_start = changes(outcomes)
    is_run_start[first_suffix] = True
    run_starts, run_lengths = find_runs(is_run_start)
    segment = np.searchsorted(first_suffix, run_starts, "right") - 1
    offset = run_starts - first_suffix[segment]
    outcome = outcomes[run_starts].astype(np.int64)

    start = segments.start[segment] + offset
    is_undecided = outcome == _UNDECIDED
    columns = (
        segments.doc_id[segment],
        segments.variant[segment],
        start,
        start + run_lengths,
        outcome,
    )
    undecided = segments.parts(
        segment[is_undecided], offset[is_undecided], run_lengths[is_undecided], length
    )
    decisions = _merge_adjacent_decisions(
        *(column[outcome >= _REMOVED] for column in columns)
    )
    return decisions, pa.concat_tables([table.filter(is_unique), undecided])


def _classify_suffixes(
    segments: Segments, anchors: np.ndarray, length: int
) -> np.ndarray:
    """Derive each suffix's outcome from the suffix array. Segments must be sorted by anchor, then by position."""
    outcomes = np.empty(segments.n_suffixes.sum(), np.int32)
    first_suffix = np.cumsum(segments.n_suffixes) - segments.n_suffixes
    min_distance = segments.anchor - segments.n_suffixes + 1
    distances = np.arange(length - ANCHOR_BYTES + 1)
    for batch in np.array_split(
        distances, min(len(outcomes) // _SUFFIXES_PER_SORT + 1, len(distances))
    ):
        distance_idx, segment = np.nonzero(
            (min_distance <= batch[:, None]) & (batch[:, None] <= segments.anchor)
        )
        offset = segments.anchor[segment] - batch[distance_idx]
        is_bucket_start = changes(distance_idx, anchors[segment])
        order, is_run_start = sort_suffixes(
            segments.text, segments.at[segment] + offset, is_bucket_start, length
        )
        segment, offset = segment[order], offset[order]

        doc_id = segments.doc_id[segment]
        backref = np.diff(segments.start[segment] + offset, prepend=0)
        run_starts, run_lengths = find_runs(is_run_start)
        outcome = np.where(backref > 0, backref, _REPEATED_ROW)
        outcome[
            is_run_start | changes(doc_id, segments.variant[segment]) | (backref < 0)
        ] = _UNDECIDED
        outcome[doc_id > np.repeat(doc_id[run_starts], run_lengths)] = _REMOVED
        outcomes[first_suffix[segment] + offset] = outcome
    return outcomes


def _merge_adjacent_decisions(
    doc_id: np.ndarray,
    variant: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    outcome: np.ndarray,
) -> pa.RecordBatch:
    """Merge contiguous decisions with the same document, variant and outcome into a single row."""
    order = np.lexsort((start, variant, doc_id))
    is_run_start = changes(doc_id[order], variant[order], outcome[order])
    is_run_start[1:] |= start[order[1:]] != stop[order[:-1]]
    run_starts, run_lengths = find_runs(is_run_start)
    first = order[run_starts]
    last = order[run_starts + run_lengths - 1]
    return pa.record_batch(
        [doc_id[first], variant[first], start[first], stop[last], outcome[first]],
        DECISION_COLUMNS,
    )


def compute_covered_spans(decisions: Column, length: int) -> Column:
    """Given all of a document's decisions, return the merged `length`-byte ranges of its removed suffixes."""

    def resolve_spans(
        starts: np.ndarray, stops: np.ndarray, outcomes: np.ndarray
    ) -> list[tuple[int, int]]:
        removed = np.zeros(stops.max(), bool)
        order = np.argsort(starts)
        for start, stop, outcome in zip(
            *(column[order].tolist() for column in (starts, stops, outcomes)),
            strict=True,
        ):
            if outcome == _REMOVED:
                removed[start:stop] = True
            elif (
                referenced := removed[start - outcome : min(start, stop - outcome)]
            ).any():
                removed[start:stop] = np.tile(
                    referenced, -((start - stop) // len(referenced))
                )[: stop - start]
        boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False))
        begins = boundaries[::2]
        ends = boundaries[1::2] + length - 1
        merge_idx = np.flatnonzero(begins[1:] <= ends[:-1])
        return list(
            zip(
                np.delete(begins, merge_idx + 1).tolist(),
                np.delete(ends, merge_idx).tolist(),
                strict=True,
            )
        )

    @F.arrow_udf(SPANS_TYPE)
    def covered_spans_udf(docs: pa.Array) -> pa.Array:
        columns = [column.to_numpy() for column in docs.values.flatten()]
        spans = [
            resolve_spans(*(column[a:b] for column in columns))
            for a, b in pairwise(docs.offsets.to_pylist())
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        )

    return covered_spans_udf(decisions)
