"""Lossless parsing of JSON into typed structs, with a fast path that uses a single `from_json` call.

A cheap check confirms that most documents are safe to parse directly with `from_json`. The rest fall back
to the lossless `tagged_json` parser, which rewrites the text and parses each nesting level separately.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from oddsguard.functions import tagged_json
from oddsguard.functions.binding import bind_once


def _may_be_reformatted(text: Column) -> Column:
    """Check whether `from_json` may have produced this text from a float, -0, an overflowing number or an object."""
    # Java formats doubles with the decimal point in the first nine characters, so most strings can skip the regex.
    is_float = text.substr(1, 9).contains(".") & text.rlike(r"^-?\d+\.")
    return is_float | (text == "0") | text.startswith('"') | text.startswith("{")


def parse_flat_object(
    document: Column, schema: StructType, verbatim: Sequence[str]
) -> Column:
    """Parse a flat JSON object whose fields all match the schema. Return null for any other input.

    Also return null if any string field listed in `verbatim` may have been reformatted during parsing.
    """

    def null_if_reformatted(parsed: Column) -> Column:
        maybe_reformatted = reduce(
            or_, (_may_be_reformatted(parsed[name]) for name in verbatim)
        )
        return F.when(maybe_reformatted, None).otherwise(parsed)

    return F.when(
        ~document.contains("]"),
        tagged_json.parse_single_value(document, schema, null_if_reformatted),
    )


def _convert_tagged_value(tagged: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            tagged_json.items(tagged),
            lambda item: _convert_tagged_value(item, data_type.elementType),
        )
        return F.when(tagged.isNotNull(), F.coalesce(elements, F.array()))
    if isinstance(data_type, StructType):

        def convert_struct(members: Column) -> Column:
            fields = (
                _convert_tagged_value(members[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
            return F.when(members.isNotNull(), F.struct(*fields))

        return bind_once(tagged_json.members(tagged, data_type.names), convert_struct)
    return tagged_json.text(tagged)


def parse_objects(document: Column, schema: StructType) -> Column:
    """Parse a single JSON value or an array of values into an array of structs. Return null if malformed.

    Leaf fields in the schema are strings, and numbers are preserved verbatim. A non-object value becomes null
    where an object is expected. An array field is null only if absent, and empty if its value is not an array.
    """
    # Force the fast path to fail on the first unquoted number. Skip it for nulls, which would look like missing keys.
    parsed_array = tagged_json.parse_single_value(
        document, ArrayType(schema), maxNumLen="0"
    )
    parsed_single = tagged_json.parse_single_value(
        document, schema, F.array, maxNumLen="0"
    )
    fast_path = (
        F.when(document.contains("null"), None)
        .when(document.startswith("["), parsed_array)
        .otherwise(parsed_single)
    )
    tagged_values = bind_once(
        tagged_json.tag_scalars(document), tagged_json.one_or_many
    )
    return F.coalesce(
        fast_path,
        F.transform(tagged_values, lambda value: _convert_tagged_value(value, schema)),
    )


def extract_raw_values(document: Column) -> Column:
    """Return the JSON text of each value that `parse_objects` finds in a well-formed document."""
    text = tagged_json.strip_leading_whitespace(document)
    elements = F.transform(
        bind_once(tagged_json.tag_scalars(document), tagged_json.items),
        tagged_json.source_text,
    )
    return F.when(text.startswith("["), elements).otherwise(F.array(text))
