"""Compare the JSON parsers with Python's json module on generated and deliberately corrupted documents."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from oddsguard.functions import tagged_json, typed_json
from oddsguard.schemas import DOUBLE, STRING, columns
from tests.builders import table


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


MALFORMED = object()


def parse(document: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            document,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def comparable(value):
    if isinstance(value, dict):
        return {key: comparable(member) for key, member in value.items()}
    if isinstance(value, list):
        return list(map(comparable, value))
    return type(value), value


def matches_json_value(actual: str | None, value) -> bool:
    if value is None or isinstance(value, str):
        return actual == value
    return comparable(parse(actual)) == comparable(value)


WHITESPACE = st.sampled_from(["", "", " ", "\n\t"])
STRINGS = st.builds(
    json.dumps, st.text('ab1.|"\\/:,{}[] \né🌿', max_size=6), ensure_ascii=st.booleans()
)
SCALARS = STRINGS | st.sampled_from(
    ["null", "true", "false", "-0", "12", "0.50", "1e3", "2E-7", "9" * 77, "1e999"]
)
KEYS = st.sampled_from(['"a"', '"a"', '"n"', '"list"', '"A"', '"\\u0061"']) | STRINGS


def json_objects(values):
    members = st.lists(
        st.tuples(WHITESPACE, KEYS, WHITESPACE, st.just(":"), WHITESPACE, values).map(
            "".join
        ),
        max_size=4,
    )
    return members.map(lambda parts: "{" + ",".join(parts) + "}")


def json_arrays(values):
    return st.lists(st.tuples(values, WHITESPACE).map("".join), max_size=3).map(
        lambda parts: f"[{','.join(parts)}]"
    )


VALUES = st.recursive(
    SCALARS,
    lambda children: json_objects(children) | json_arrays(children),
    max_leaves=8,
)
WELL_FORMED_JSON = st.tuples(
    WHITESPACE,
    VALUES | json_objects(SCALARS) | json_objects(json_arrays(json_objects(STRINGS))),
    WHITESPACE,
)


@st.composite
def documents_and_corruptions(draw):
    document = "".join(draw(WELL_FORMED_JSON))
    offset = draw(st.integers(0, len(document)))
    noise = draw(
        st.sampled_from(
            ["", "", ",", '"', "]", "}", ":", "0", "x", "\\", "NaN", "\x00"]
        )
    )
    return [
        document,
        document[:offset],
        document[:offset] + noise + document[offset + 1 :],
        document + noise,
    ]


@pytest.fixture(scope="module")
def documents(spark):
    corpus = {
        "{'a':1}",
        "{1:2}",
        '{"a":01}',
        '{"a":1,}',
        '{"a":[1 x]}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"},null]} junk',
        '{"a":"x"}],"values":[null,{"a":"y"}',
        '{"a":"x"}],"other":[{}',
        '{"list":"","a":"x"}',
        '{"list":{"a":"x"}}',
        '{"list":["x",{"a":"y"}]}',
        json.dumps({"a": 'long "quoted" ' * 20_000, "n": 1}),
    }

    @settings(
        max_examples=1500,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=[*HealthCheck],
    )
    @given(documents_and_corruptions())
    def collect_examples(examples):
        corpus.update(examples)

    collect_examples()
    return table(spark, ((text,) for text in sorted(corpus)), "document string")


def test_raw_values_are_preserved_and_only_standard_json_is_accepted(documents):
    document_col = F.col("document")
    raw_values_col = F.when(
        typed_json.parse_objects(document_col, columns(a=STRING)).isNotNull(),
        typed_json.extract_raw_values(document_col),
    )
    for text, actual in documents.select(document_col, raw_values_col).collect():
        expected = parse(text)
        if expected is MALFORMED:
            assert actual is None, text
        else:
            expected_values = expected if isinstance(expected, list) else [expected]
            assert comparable(list(map(parse, actual))) == comparable(
                expected_values
            ), text


def test_parse_objects_matches_python_parser(documents):
    def assert_object_matches(actual, expected, text):
        if not isinstance(expected, dict):
            assert actual is None, text
            return
        assert matches_json_value(actual["a"], expected.get("a")), text
        if "list" in actual.asDict():
            assert (actual["list"] is None) == ("list" not in expected), text
            expected_items = (
                expected["list"] if isinstance(expected.get("list"), list) else []
            )
            for pair in zip(actual["list"] or [], expected_items, strict=True):
                assert_object_matches(*pair, text)

    schema = columns(a=STRING, list=ArrayType(columns(a=STRING)))
    for text, actual in documents.select(
        "document", typed_json.parse_objects(F.col("document"), schema)
    ).collect():
        expected = parse(text)
        assert (actual is None) == (expected is MALFORMED), text
        if actual is not None:
            for pair in zip(
                actual,
                expected if isinstance(expected, list) else [expected],
                strict=True,
            ):
                assert_object_matches(*pair, text)


def test_flat_object_fast_path_matches_python_parser_when_not_null(documents):
    fast_path_col = typed_json.parse_flat_object(
        F.col("document"), columns(a=STRING, n=DOUBLE), verbatim=["a"]
    )
    parsed_rows = [
        row
        for row in documents.select("document", fast_path_col).collect()
        if row[1] is not None
    ]
    assert len(parsed_rows) > 200
    for text, actual in parsed_rows:
        expected = parse(text)
        assert matches_json_value(actual.a, expected.get("a")), text
        assert expected.get("n") is None or isinstance(
            expected["n"], RawJsonNumber
        ), text
        assert actual.n == (
            None if expected.get("n") is None else float(expected["n"])
        ), text


def test_entries_report_json_type_of_last_value_per_key(documents):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
    }
    entries_col = tagged_json.entries(tagged_json.tag_scalars(F.col("document")))
    entry_types_col = F.transform(
        entries_col,
        lambda entry: F.array(entry["key"], tagged_json.kind(entry["value"])),
    )
    for text, actual in documents.select("document", entry_types_col).collect():
        expected = parse(text)
        if isinstance(expected, dict):
            assert sorted(actual) == sorted(
                [key, json_types[type(member)]] for key, member in expected.items()
            ), text
        else:
            assert actual is None, text
