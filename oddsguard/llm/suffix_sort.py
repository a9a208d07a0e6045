"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets within a single task.

Multikey quicksort sorts each bucket to a shallow depth. Groups that remain tied share a long common prefix and
are sorted with a blind trie. Each step is vectorised with NumPy across all buckets and tries.
"""

import numpy as np

from oddsguard.llm.arrays import (
    changes,
    concat_ranges,
    find_runs,
    windows,
    sliding_uint64_view,
)

SHALLOW_BYTES = 16
# Suffixes are read as 8-byte words, so the text needs this much padding after the last compared byte.
PADDING = 8


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes in each bucket by their first `depth` bytes.

    Returns the suffix array as indices into `starts`, and a mask of entries that differ from their predecessor.
    """
    shallow_depth = min(SHALLOW_BYTES, (depth - 1) // 8 * 8)
    order, group_starts, sizes = _multikey_quicksort(
        text, starts, *find_runs(is_bucket_start), shallow_depth
    )
    differs = np.ones(len(starts), bool)
    if len(group_starts):
        positions = concat_ranges(group_starts, sizes)
        tied = order[positions]
        rank = _BlindTries(
            text, starts[tied] + shallow_depth, depth - shallow_depth, sizes
        ).ranks()
        rank_order = np.argsort(rank, kind="stable")
        order[positions], differs[positions] = tied[rank_order], changes(
            rank[rank_order]
        )
    return order, differs


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    group_starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by the first `max_depth` bytes, and the start index and size of each tied group."""
    words = sliding_uint64_view(text, ">")
    order = np.arange(len(starts))
    depths = np.zeros_like(group_starts)
    tied_groups = []
    rng = np.random.default_rng(0)
    while True:
        needs_deep_sort = (sizes > 1) & (depths == max_depth)
        tied_groups.append((group_starts[needs_deep_sort], sizes[needs_deep_sort]))
        unsorted = np.flatnonzero((sizes > 1) & ~needs_deep_sort)
        if not len(unsorted):
            return order, *map(np.concatenate, zip(*tied_groups, strict=True))
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        members = order[concat_ranges(group_starts, sizes)]
        offsets = np.cumsum(sizes) - sizes
        keys = words[starts[members] + np.repeat(depths, sizes)].astype(np.uint64)
        pivot = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(np.int64)], sizes
        )
        partitions = []
        for mask, partition_depths in (
            (keys < pivot, depths),
            (keys == pivot, depths + 8),
            (keys > pivot, depths),
        ):
            partition_sizes = np.diff(np.cumsum(mask)[offsets + sizes - 1], prepend=0)
            order[concat_ranges(group_starts, partition_sizes)] = members[mask]
            partitions.append((group_starts, partition_sizes, partition_depths))
            group_starts = group_starts + partition_sizes
        group_starts, sizes, depths = map(np.concatenate, zip(*partitions, strict=True))


class _BlindTries:
    """A forest of binary blind tries, one per group of suffixes.

    Each node stores only the index of its branching bit. Insertion follows those bits to a leaf, skipping the
    bits in between, and a single comparison with that leaf determines the insertion point.

    Inserting suffix s creates node s with child edges 2s and 2s + 1. Root edges are stored after all child edges.
    An edge points to an internal node or to leaf s, encoded as ~s. Equal suffixes share a leaf.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, length: int, group_sizes: np.ndarray
    ) -> None:
        n = len(starts)
        self._bytes = windows(text, starts, -(-length // 8) * 8)
        self._bytes[:, length:] = 0
        self._roots = 2 * n + np.arange(len(group_sizes))
        self._root_of = np.repeat(self._roots, group_sizes)
        self._target = np.empty(2 * n + len(group_sizes), np.int64)
        self._branch_bit = np.empty(n, np.int64)
        self._leaf_of = np.arange(n)
        group_starts = np.cumsum(group_sizes) - group_sizes
        self._target[self._roots] = ~group_starts
        pending = concat_ranges(group_starts + 1, group_sizes - 1)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the rank of each suffix's leaf in a left-to-right traversal of all tries."""
        levels = [self._roots]
        while len(nodes := (targets := self._target[levels[-1]])[targets >= 0]):
            levels.append(np.concatenate([2 * nodes, 2 * nodes + 1]))
        internal_edges = [edges[self._target[edges] >= 0] for edges in levels]
        leaf_counts = np.ones_like(self._target)
        offsets = np.empty_like(self._target)
        for edges in reversed(internal_edges):
            left = 2 * self._target[edges]
            leaf_counts[edges] = leaf_counts[left] + leaf_counts[left + 1]
        offsets[self._roots] = (
            np.cumsum(leaf_counts[self._roots]) - leaf_counts[self._roots]
        )
        for edges in internal_edges:
            left = 2 * self._target[edges]
            offsets[left], offsets[left + 1] = (
                offsets[edges],
                offsets[edges] + leaf_counts[left],
            )
        edges = np.concatenate(levels)
        leaf_edges = edges[self._target[edges] < 0]
        rank = np.empty_like(self._leaf_of)
        rank[~self._target[leaf_edges]] = offsets[leaf_edges]
        return rank[self._leaf_of]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert a batch of suffixes, splitting each edge at most once. Return the conflicting suffixes to retry."""
        leaves = ~self._target[
            self._descend(suffixes, np.full(len(suffixes), 8 * self._bytes.shape[1]))
        ]
        difference = self._bytes.take(suffixes, axis=0) ^ self._bytes.take(
            leaves, axis=0
        )
        differs = difference.view(np.uint64).any(axis=1)
        self._leaf_of[suffixes] = np.where(differs, suffixes, leaves)

        suffixes = suffixes[differs]
        difference = difference[differs]
        byte_idx = (difference != 0).argmax(axis=1)
        bits = (
            8 * byte_idx
            + 8
            - np.frexp(
                difference[np.arange(len(byte_idx)), byte_idx].astype(np.float32)
            )[1]
        )
        edges, insert_idx = np.unique(self._descend(suffixes, bits), return_index=True)
        nodes = suffixes[insert_idx]
        side = self._bit(nodes, bits[insert_idx])
        self._branch_bit[nodes] = bits[insert_idx]
        self._target[2 * nodes + side] = ~nodes
        self._target[2 * nodes + 1 - side] = self._target[edges]
        self._target[edges] = nodes
        return np.delete(suffixes, insert_idx)

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the edge where each suffix reaches a leaf or a node that branches at or after its stop bit."""
        edges = self._root_of[suffixes]
        active = np.arange(len(suffixes))
        while len(active := active[self._target[edges[active]] >= 0]):
            active = active[
                self._branch_bit[self._target[edges[active]]] < stop_bits[active]
            ]
            nodes = self._target[edges[active]]
            edges[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bit[nodes]
            )
        return edges

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self._bytes[suffixes, bits >> 3] >> (7 - (bits & 7))) & 1
