"""Chat formatting with round-trip validation: rendered text is parsed back, and escaped until it matches the input.

    conversation = turn*
    turn         = opening role separator text closing "\\n"

Text is left unchanged unless the parser would misread it. In that case a backslash is inserted inside each marker,
as in `<\\/turn>`, so that a tokenizer does not match the marker either.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsguard.llm.corpus import cast_id, text_or_empty
from oddsguard.operators.relational import union_all

_ESCAPE = "\\"
_PARTS_SCHEMA = "conv_id long, block long, part int, text string, loss_spans array<struct<start: int, stop: int>>"
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_CHARS_PER_BATCH = 2**22
# Per-row overhead that counts towards the batch size, in addition to the row's text.
_ROW_OVERHEAD_CHARS = 256


class Turn(NamedTuple):
    """A parsed turn. `start` and `stop` (exclusive) are the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    stop: int


class ChatTemplate:
    """Renderer and parser for a chat format defined by its opening, separator and closing markers."""

    def __init__(
        self, opening: str = "### ", separator: str = ": ", closing: str = "</turn>"
    ) -> None:
        markers = opening, separator, closing
        if any(
            _ESCAPE in marker or sum(other.startswith(marker) for other in markers) > 1
            for marker in markers
        ):
            raise ValueError(
                "no marker may be empty, hold a backslash or begin with another marker"
            )
        self.opening, self.separator, self.closing = markers
        escapable = f"[{re.escape(_ESCAPE + ''.join(sorted({c for marker in markers for c in marker[:2]})))}]"
        self._escapable = re.compile(escapable)
        self._escaped = re.compile(rf"\\({escapable})")
        # Maps each field's end marker to the markers that are reserved inside that field.
        reserved = {separator: markers, closing: (opening, closing)}
        self._markers = {
            end: re.compile("|".join(map(re.escape, literals)))
            for end, literals in reserved.items()
        }
        self._tokens = {
            end: re.compile(rf"\\{escapable}|{regex.pattern}")
            for end, regex in self._markers.items()
        }

    def parse(self, rendered: str) -> list[Turn] | None:
        """Parse the turns in a single left-to-right pass. Return None if the text does not match the grammar."""
        turns, pos = [], 0
        while pos < len(rendered):
            role_start = pos + len(self.opening)
            separator = rendered.startswith(self.opening, pos) and self._field_end(
                rendered, role_start, self.separator
            )
            closing = separator and self._field_end(
                rendered, separator.end(), self.closing
            )
            if not closing or not rendered.startswith("\n", closing.end()):
                return None
            role = rendered[role_start : separator.start()]
            text = rendered[separator.end() : closing.start()]
            turns.append(
                Turn(
                    self.unescape(role),
                    self.unescape(text),
                    separator.end(),
                    closing.start(),
                )
            )
            pos = closing.end() + 1
        return turns

    def unescape(self, field: str) -> str:
        return self._escaped.sub(r"\1", field)

    def render(self, role: str, text: str) -> str:
        """Render one turn with the minimum escaping needed to round-trip through the parser."""
        for escaped_role in self._spellings(role, self.separator):
            for escaped_text in self._spellings(text, self.closing):
                rendered = f"{self.opening}{escaped_role}{self.separator}{escaped_text}{self.closing}\n"
                if [turn[:2] for turn in self.parse(rendered) or ()] == [(role, text)]:
                    return rendered
        raise ValueError("the template's markers are ambiguous")

    def _spellings(self, field: str, end_marker: str) -> Iterator[str]:
        """Yield the field unchanged, then with its markers escaped, then with every escapable character escaped."""
        yield field
        backslash_escaped = field.replace(_ESCAPE, 2 * _ESCAPE)
        yield self._markers[end_marker].sub(
            lambda match: match[0][0] + _ESCAPE + match[0][1:], backslash_escaped
        )
        yield self._escapable.sub(r"\\\g<0>", field)

    def _field_end(self, rendered: str, start: int, end_marker: str) -> re.Match | None:
        """Return the match for the first unescaped marker from `start`, or None unless it is `end_marker`."""
        match = next(
            (
                token
                for token in self._tokens[end_marker].finditer(rendered, start)
                if token[0][0] != _ESCAPE
            ),
            None,
        )
        return match if match and match[0] == end_marker else None


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_block: int = 1024,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training text with a loss mask.

    Returns `conv_id`, `block`, `part`, `text`, `loss_spans`, `is_whole` and `n_escaped`, the number of texts that
    needed escaping. The spans are the code point ranges of the text of `loss_roles` turns, excluding markers.

    A typical conversation produces one row, with `is_whole` set. A very large one is partitioned into blocks of
    `turns_per_block` turn numbers, and split at turn boundaries after `part_chars` characters. Concatenating its
    parts, ordered by block and part, gives the full conversation. A single turn is never split.

    A null text or role is treated as an empty string. Null turn numbers come last, in a null block, and ties are
    ordered by role, then text. Duplicate rows produce duplicate turns. Rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    template = template or ChatTemplate()

    def render_part(source_turns: list[tuple[str, str]]) -> dict:
        text = "".join(template.render(*turn) for turn in source_turns)
        parsed = template.parse(text)
        if [turn[:2] for turn in parsed or ()] != source_turns:
            raise ValueError("a rendered conversation does not parse back to its turns")
        spans = [(turn.start, turn.stop) for turn in parsed if turn.role in loss_roles]
        return {
            "text": text,
            "loss_spans": spans,
            "n_escaped": sum(len(t.text) < t.stop - t.start for t in parsed),
        }

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), block_rows in groupby(
            rows, itemgetter("conv_id", "block")
        ):
            first_row = next(block_rows)
            has_sentinel = first_row["role"] is None
            batches = _batch_rows(
                block_rows if has_sentinel else chain([first_row], block_rows),
                part_chars,
            )
            for part_index, (batch, next_batch) in enumerate(
                pairwise(chain(batches, [None]))
            ):
                is_whole = (
                    block == part_index == 0 and not has_sentinel and next_batch is None
                )
                metadata = {
                    "conv_id": conv_id,
                    "block": block,
                    "part": part_index,
                    "is_whole": is_whole,
                }
                yield metadata | render_part(
                    [(row["role"], row["text"]) for row in batch]
                )

    normalized = turns.select(
        cast_id("conv_id").alias("conv_id"),
        F.floor(cast_id("turn") / turns_per_block).alias("block"),
        cast_id("turn").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # A sentinel row has a null role, so it sorts first. It signals to block 0 that the conversation has other blocks.
    sentinels = (
        normalized.where(~F.col("block").eqNullSafe(0))
        .select("conv_id", F.lit(0).alias("block"))
        .distinct()
    )
    blocks = (
        union_all([normalized, sentinels])
        .repartition("conv_id", "block")
        .sortWithinPartitions(*normalized.columns)
    )
    return _map_rows(
        blocks, render_partition, f"{_PARTS_SCHEMA}, is_whole boolean, n_escaped int"
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute each conversation's digests from its formatted parts alone, for comparison with the source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. `formatted_chars` counts all rendered code points.

    Rows with `is_whole` set are hashed before the shuffle. SHA-256 is sequential, so the parts of any other
    conversation are shuffled to one partition and streamed through a single task, a few at a time.
    """
    template, digest_columns = (
        template or ChatTemplate(),
        StructType.fromDDL(_DIGESTS_SCHEMA).names,
    )

    def compute_digests(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for text, spans in map(itemgetter("text", "loss_spans"), parts):
            if (turns := template.parse(text)) is None:
                raise ValueError(f"conversation {conv_id} does not follow the template")
            loss_text = "".join(
                template.unescape(text[span["start"] : span["stop"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        values = (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(digest_columns, values, strict=True), conv_id=conv_id)

    def hash_whole_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            compute_digests(row["conv_id"], [row]) if row["is_whole"] else row
            for row in rows
        )

    def hash_split_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, is_hashed), group in groupby(
            rows, lambda row: (row["conv_id"], row["text"] is None)
        ):
            yield from group if is_hashed else [compute_digests(conv_id, group)]

    parts = formatted.select(*StructType.fromDDL(_PARTS_SCHEMA).names, "is_whole")
    partially_hashed = _map_rows(
        parts, hash_whole_conversations, f"{_PARTS_SCHEMA}, {_DIGESTS_SCHEMA}"
    ).repartition("conv_id")
    sorted_parts = partially_hashed.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    return _map_rows(
        sorted_parts, hash_split_conversations, f"conv_id long, {_DIGESTS_SCHEMA}"
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, in Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in _batch_rows(results, _CHARS_PER_BATCH, _ROW_OVERHEAD_CHARS)
        )

    return df.mapInArrow(map_partition, schema)


def _batch_rows(
    rows: Iterable[dict], target_chars: int, row_overhead: int = 1
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing once their text length plus `row_overhead` per row reaches `target_chars`."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text") or "") + row_overhead
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
