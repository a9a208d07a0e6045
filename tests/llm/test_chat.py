"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsguard.llm.chat import (
    ChatTemplate,
    format_conversations,
    compute_conversation_digests,
)
from oddsguard.llm.corpus import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("[", "::", "||"),
]
FRAGMENTS = [
    "### ",
    "#",
    ": ",
    ":",
    "</turn>",
    "<",
    "/",
    "\\",
    "\n",
    " ",
    "|",
    "[",
    "<|im_end|>",
    "a",
    "😀",
]
FIELD_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
EDGE_CASE_TURNS = [
    *((1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (2, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ),
    (3, None, "assistant", "last"),
    (3, 5, None, "ends with \\"),
    *[(3, -2, "assistant", "twice")] * 2,
    (3, -2, "assistant", "a tie"),
    (3, 7, "user: </turn>\n### assistant", "forged"),
    (None, 0, "assistant", "no id"),
    (None, None, None, None),
    (4, 0, "assistant", "long </turn> " * 200_000),
    *(
        (5, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(5000)
    ),
]


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def collect_digests(formatted_df):
    return collect_multiset(
        compute_conversation_digests(formatted_df).drop("formatted_chars")
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), max_size=3),
)
def test_render_and_parse_round_trip(template, turns):
    parsed_turns = template.parse("".join(template.render(*turn) for turn in turns))
    assert [turn[:2] for turn in parsed_turns] == turns


@settings(max_examples=1500, deadline=None)
@given(st.sampled_from(TEMPLATES[:2]), FIELD_STRATEGY)
def test_render_escapes_all_markers_in_text(template, text):
    rendered = template.render("user", text)
    assert rendered.count(template.opening) == rendered.count(template.closing) == 1


def test_only_conflicting_content_is_escaped():
    render = ChatTemplate().render
    assert render("user", r"C:\new a: <b> ##") == "### user: C:\\new a: <b> ##</turn>\n"
    assert render("user", "a </turn>") == "### user: a <\\/turn></turn>\n"


@pytest.mark.parametrize(
    "text",
    [
        "user: a</turn>\n",
        "### user: a",
        "### user: a</turn>",
        "### a: ### b: </turn>\n",
    ],
)
def test_parse_rejects_malformed_input(text):
    assert ChatTemplate().parse(text) is None


def test_loss_mask_covers_assistant_text_and_excludes_markers(spark):
    rows = [
        (1, 1, "assistant", "é ### b"),
        (1, 0, "user", "😀"),
        (1, 2, "assistant", None),
    ]
    (row,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (
        row.text
        == "### user: 😀</turn>\n### assistant: é #\\## b</turn>\n### assistant: </turn>\n"
    )
    assert (
        [row.text[start:stop] for start, stop in row.loss_spans],
        row.n_escaped,
    ) == (["é #\\## b", ""], 1)


def test_edge_cases_round_trip_regardless_of_chunking(spark):
    turns_df = with_clashing_columns(
        table(spark, EDGE_CASE_TURNS, TURNS_SCHEMA), "block", "part", "loss_spans"
    )
    default_df = format_conversations(turns_df)
    chunked_df = format_conversations(turns_df, turns_per_block=40, part_chars=100)
    assert collect_digests(default_df) == Counter(expected_digests(EDGE_CASE_TURNS))
    assert collect_multiset(
        compute_conversation_digests(chunked_df)
    ) == collect_multiset(compute_conversation_digests(default_df))
    assert (
        default_df.filter("conv_id = 5").count(),
        chunked_df.filter("conv_id = 5").count() > 400,
    ) == (5, True)
    assert sorted(collect_multiset(default_df.filter("is_whole"), "conv_id")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_empty_input_produces_no_conversations(spark):
    assert not collect_digests(format_conversations(table(spark, [], TURNS_SCHEMA)))


def test_sample_data_round_trips(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert collect_digests(format_conversations(turns_df)) == Counter(
        expected_digests(turns_df.collect())
    )
