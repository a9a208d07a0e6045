"""Strict, lossless JSON parsing built on `from_json`.

On its own, `from_json` cannot distinguish "0.5" from 0.5 or a null from a missing key, normalizes 0.50
to 0.5, and accepts trailing content. Event ids and validation depend on these distinctions, so
`tag_scalars` first encodes every scalar as a string tagged to preserve its original type:

    "abc" -> "|abc"        0.50 -> "0.50|"        true -> "true|"        null -> "null|"

`members`, `entries` and `items` then parse one nesting level of a tagged document. They return *tagged values*:
one of the strings above, the tagged text of a nested object or array, or SQL null for a missing key.
`kind`, `text`, `number` and `source_text` decode a tagged value.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from oddsguard.functions.binding import bind_once

# Use possessive quantifiers on groups to avoid a regex stack overflow on long input.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_UNQUOTED_SCALAR = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
_PUNCTUATION_AND_KEYS = rf'\G((?:[\s,\[\]{{}}]+(?:"{_STRING_BODY}"\s*+:\s*+)?)*+)'
_NEXT_SCALAR = (
    rf'{_PUNCTUATION_AND_KEYS}(?:"({_STRING_BODY})"|({_UNQUOTED_SCALAR})(?!\s*+:))'
)
_NEXT_TAGGED_SCALAR = (
    rf'{_PUNCTUATION_AND_KEYS}(?:(")\|({_STRING_BODY}")|"([^"|]++)\|")'
)

_WHITESPACE = " \t\r\n"
_TAGGED_NULL = "null|"
_JSON_TYPE_BY_FIRST_CHAR = {
    "|": "string",
    '"': "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def strip_leading_whitespace(document: Column) -> Column:
    """Strip leading whitespace so that the first character identifies the JSON type."""
    return F.ltrim(document, F.lit(_WHITESPACE))


def tag_scalars(document: Column) -> Column:
    """Tag the scalars in a JSON document. Malformed input remains malformed."""
    return F.regexp_replace(
        strip_leading_whitespace(document), _NEXT_SCALAR, '$1"$3|$2"'
    )


def parse_single_value(
    document: Column,
    data_type: DataType,
    transform_fn: Callable[[Column], Column] = lambda value: value,
    **options: str,
) -> Column:
    """Parse strict JSON and apply `transform_fn`. Return null unless the input is exactly one `data_type` value.

    The input is wrapped in an array between two null sentinels and must be the only element between them.
    Bypassing this check requires an unquoted null and a closing bracket, and tagged text has no unquoted nulls.
    """
    wrapped = F.concat(F.lit('{"values":[null,'), document, F.lit(",null]}"))
    schema = (
        StructType().add("values", ArrayType(data_type)).add("corrupt", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_value = (
            (F.size(values) == 3)
            & F.get(values, 0).isNull()
            & F.get(values, 2).isNull()
        )
        return F.when(
            parsed["corrupt"].isNull() & is_single_value, transform_fn(F.get(values, 1))
        )

    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS | options), unwrap
    )


def members(tagged: Column, field_names: Iterable[str]) -> Column:
    """Return the named fields as a struct, or null for non-objects. Duplicate keys keep their last value."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return F.when(tagged.startswith("{"), parse_single_value(tagged, schema))


def parse_members(document: Column, field_names: Iterable[str]) -> Column:
    """Tag a raw JSON document and extract the named fields with `members`."""
    return bind_once(tag_scalars(document), lambda tagged: members(tagged, field_names))


def entries(tagged: Column) -> Column:
    """Return an object's (key, value) pairs deduplicated by key, or null for non-objects."""

    def deduplicate_by_key(pairs: Column) -> Column:
        keys = pairs["key"]
        deduped_pairs = F.filter(
            pairs, lambda pair, index: F.array_position(keys, pair["key"]) == index + 1
        )
        return F.when(F.size(F.array_distinct(keys)) == F.size(pairs), pairs).otherwise(
            deduped_pairs
        )

    parsed = parse_single_value(tagged, MapType(StringType(), StringType()))
    return F.when(
        tagged.startswith("{"),
        bind_once(F.reverse(F.map_entries(parsed)), deduplicate_by_key),
    )


def items(tagged: Column) -> Column:
    """Return an array's elements, or null for non-arrays."""
    return F.when(
        tagged.startswith("["), parse_single_value(tagged, ArrayType(StringType()))
    )


def one_or_many(tagged: Column) -> Column:
    """Parse a tagged document as an array, wrapping a non-array value in one. Return null if malformed."""
    return F.when(tagged.startswith("["), items(tagged)).otherwise(
        parse_single_value(tagged, StringType(), F.array)
    )


def kind(tagged: Column) -> Column:
    """Return the JSON type: string, object, array, null, boolean or number. Also accepts trimmed, untagged JSON."""
    json_type = F.when(tagged.isNull(), None)
    for first_char, type_name in _JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(tagged.startswith(first_char), type_name)
    return json_type.otherwise("number")


def is_string(tagged: Column) -> Column:
    return tagged.startswith("|")


def is_missing(tagged: Column) -> Column:
    """Check whether the value is absent or a JSON null."""
    return tagged.isNull() | (tagged == _TAGGED_NULL)


def string(tagged: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    return F.when(is_string(tagged), F.substr(tagged, F.lit(2)))


def number(tagged: Column) -> Column:
    """Return a JSON number as a double, or null for other types, including quoted numbers."""
    return F.when(
        ~is_string(tagged) & ~is_missing(tagged),
        _strip_tag_suffix(tagged).try_cast("double"),
    )


def text(tagged: Column) -> Column:
    """Return strings unquoted, JSON null as null, and other values as compact JSON with numbers verbatim."""
    return F.coalesce(string(tagged), F.when(tagged != _TAGGED_NULL, _untag(tagged)))


def source_text(tagged: Column) -> Column:
    """Serialize the value as compact JSON."""
    array_json = F.to_json(F.array(string(tagged)))
    return F.when(is_string(tagged), F.btrim(array_json, F.lit("[]"))).otherwise(
        _untag(tagged)
    )


def _strip_tag_suffix(tagged: Column) -> Column:
    return F.rtrim(tagged, F.lit("|"))


def _untag(tagged: Column) -> Column:
    return F.regexp_replace(_strip_tag_suffix(tagged), _NEXT_TAGGED_SCALAR, "$1$2$3$4")
