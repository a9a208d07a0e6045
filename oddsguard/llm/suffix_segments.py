"""Compact representation of suffixes for the Spark shuffle.

The *anchor* of a suffix is its minimizer (Roberts et al., 2004): the 16-byte substring with the smallest hash within
its first `length` bytes. Suffixes that share those bytes have the same anchor at the same offset, so the suffix
array is bucketed by anchor and offset. Adjacent suffixes usually share an anchor and are shuffled together as one
*segment*, which takes under four bytes per suffix instead of `length`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from oddsguard.llm.arrays import (
    to_binary_array,
    changes,
    get_bytes_and_offsets,
    iter_batch_slices,
    concat_ranges,
    find_runs,
    windows,
    sliding_uint64_view,
)

ANCHOR_BYTES = 16
MAX_LENGTH = 256

# `start` is the first suffix's offset in its document, and `anchor` is the anchor's offset in `text`.
_FIELD_DTYPES = {
    "doc_id": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "anchor": np.uint8,
    "n_suffixes": np.uint8,
}
_SUFFIXES_PER_CHUNK = 2**17
_EXCERPT_BYTES_PER_BATCH = 2**20
_POSITION_MASK = np.uint64(2**20 - 1)
# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_hash(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    state = state * _HASH_MULTIPLIERS[0]
    state ^= state >> np.uint64(31)
    state += word
    state *= _HASH_MULTIPLIERS[1]
    return state


def _hash_substrings(text: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    words = sliding_uint64_view(text, "<")
    state = words[starts + n_bytes - 8]
    for offset in range(0, n_bytes - 8, 8):
        state = _mix_hash(state, words[starts + offset])
    return (state ^ (state >> np.uint64(32))).view(np.int64)


def _build_segment_table(text: pa.BinaryArray, **fields: np.ndarray) -> pa.Table:
    return pa.table(
        {
            **{
                name: fields[name].astype(dtype)
                for name, dtype in _FIELD_DTYPES.items()
            },
            "text": text,
        }
    )


def _extract_excerpts(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    width = int(sizes.max(initial=1))
    buffers = [text[:0]]
    for batch in iter_batch_slices(sizes, _EXCERPT_BYTES_PER_BATCH):
        mask = np.arange(width, dtype=np.int16) < sizes[batch].astype(np.int16)[:, None]
        buffers.append(windows(text, starts[batch], width)[mask])
    return to_binary_array(np.concatenate(buffers), sizes)


def _concat_and_pad(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(2 * MAX_LENGTH, np.uint8)])


def cut(
    docs: pa.RecordBatch, length: int, anchor_filter: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.Table]:
    """Group suffixes of at least `length` bytes into segments and yield those whose anchor hash passes `anchor_filter`.

    Long texts are processed in overlapping chunks.
    """
    data, offsets = get_bytes_and_offsets(docs["text"])
    n_suffixes = np.maximum(np.diff(offsets) - length + 1, 0)
    n_chunks = -(-n_suffixes // _SUFFIXES_PER_CHUNK)
    row_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    chunk_starts = (
        concat_ranges(np.zeros_like(n_chunks), n_chunks) * _SUFFIXES_PER_CHUNK
    )
    sizes = (
        np.minimum(n_suffixes[row_indices] - chunk_starts, _SUFFIXES_PER_CHUNK)
        + length
        - 1
    )
    source_offsets = offsets[row_indices] + chunk_starts
    doc_keys = {
        name: docs[name].to_numpy()[row_indices] for name in ("doc_id", "variant")
    }
    for batch in iter_batch_slices(sizes, _SUFFIXES_PER_CHUNK):
        text = _concat_and_pad(
            data[pos : pos + n]
            for pos, n in zip(source_offsets[batch], sizes[batch], strict=True)
        )
        buffer_offsets = np.cumsum(sizes[batch]) - sizes[batch]
        suffix_offsets = concat_ranges(buffer_offsets, sizes[batch] - length + 1)
        anchors = _find_anchor_positions(text, length)[suffix_offsets]
        run_starts, run_lengths = find_runs(changes(anchors))
        if not (
            mask := anchor_filter(
                _hash_substrings(text, anchors[run_starts], ANCHOR_BYTES)
            )
        ).any():
            continue
        run_starts = run_starts[mask]
        run_lengths = run_lengths[mask]
        segment_offsets = suffix_offsets[run_starts]
        chunk_indices = np.searchsorted(buffer_offsets, segment_offsets, "right") - 1
        yield _build_segment_table(
            _extract_excerpts(text, segment_offsets, run_lengths + length - 1),
            **{name: values[batch][chunk_indices] for name, values in doc_keys.items()},
            start=chunk_starts[batch][chunk_indices]
            + segment_offsets
            - buffer_offsets[chunk_indices],
            anchor=anchors[run_starts] - segment_offsets,
            n_suffixes=run_lengths,
        )


def _find_anchor_positions(text: np.ndarray, length: int) -> np.ndarray:
    """Locate the minimum hash in each sliding window. Positions are packed into the low bits to break ties leftmost."""
    words = sliding_uint64_view(text, "<").copy()
    min_hashes = _mix_hash(words[:-8], words[8:]) & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    window_size = 1
    n_candidates = length - ANCHOR_BYTES + 1
    while step := min(window_size, n_candidates - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size += step
    return (min_hashes & _POSITION_MASK).view(np.int64)


class Segments:
    """A table of segments as NumPy columns. Segment i starts at offset `at[i]` in `text`."""

    def __init__(self, table: pa.Table) -> None:
        self.doc_id, self.variant, self.start, self.anchor, self.n_suffixes = (
            table[name].to_numpy().astype(np.int64, copy=False)
            for name in _FIELD_DTYPES
        )
        chunks = [get_bytes_and_offsets(chunk) for chunk in table["text"].chunks]
        self.text = _concat_and_pad(data for data, _ in chunks)
        sizes = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in chunks)]
        )
        self.at = np.cumsum(sizes) - sizes

    def hashes(self, offset: np.ndarray | int, n_bytes: int) -> np.ndarray:
        """Hash `n_bytes` bytes starting at `offset` in each segment."""
        return _hash_substrings(self.text, self.at + offset, n_bytes)

    def anchor_hashes(self) -> np.ndarray:
        return self.hashes(self.anchor, ANCHOR_BYTES)

    def parts(
        self, indices: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int
    ) -> pa.Table:
        """Slice the segments at `indices`, taking `counts` suffixes starting at `offsets`."""
        return _build_segment_table(
            _extract_excerpts(
                self.text, self.at[indices] + offsets, counts + length - 1
            ),
            doc_id=self.doc_id[indices],
            variant=self.variant[indices],
            start=self.start[indices] + offsets,
            anchor=self.anchor[indices] - offsets,
            n_suffixes=counts,
        )

    def singly(self, length: int) -> Iterator[pa.Table]:
        """Explode the segments into one segment per suffix."""
        for batch in iter_batch_slices(self.n_suffixes, _SUFFIXES_PER_CHUNK):
            counts = self.n_suffixes[batch]
            indices = np.repeat(np.arange(batch.start, batch.stop), counts)
            yield self.parts(
                indices,
                concat_ranges(np.zeros_like(counts), counts),
                np.ones_like(indices),
                length,
            )


def pack_segments(
    table: pa.Table, run_starts: np.ndarray
) -> tuple[list[bytes], list[bytes]]:
    """Compress the fields and texts of each run of segments delimited by `run_starts`. Fields use byte-plane layout."""
    planes = np.vstack(
        [table[name].to_numpy()[:, None].view(np.uint8).T for name in _FIELD_DTYPES]
    )
    data, offsets = get_bytes_and_offsets(table["text"].combine_chunks())
    bounds = np.append(run_starts, len(table))
    compress = zstandard.ZstdCompressor(level=1).compress
    fields = [
        compress(planes[:, start:stop].tobytes())
        for start, stop in pairwise(bounds.tolist())
    ]
    return fields, [
        compress(data[start:stop]) for start, stop in pairwise(offsets[bounds].tolist())
    ]


def unpack_segments(
    fields: Iterable[bytes], texts: Iterable[bytes], length: int
) -> pa.Table:
    """Decompress one or more runs from `pack_segments` into a segment table."""
    decompress = zstandard.ZstdDecompressor().decompress
    dtype = np.dtype(list(_FIELD_DTYPES.items()))
    planes = np.hstack(
        [
            np.frombuffer(decompress(packed), np.uint8).reshape(dtype.itemsize, -1)
            for packed in fields
        ]
    )
    records = np.frombuffer(planes.T.tobytes(), dtype)
    text = to_binary_array(
        b"".join(map(decompress, texts)),
        records["n_suffixes"].astype(np.int64) + length - 1,
    )
    return _build_segment_table(text, **{name: records[name] for name in _FIELD_DTYPES})
