"""Two validators for topic payloads that are stricter than the streaming check and give producers actionable errors.

`validate_records` lists readable messages for every error in a record. `schema_violations` validates it against
a JSON Schema document. Both enforce JSON types, so a quoted price is not a number.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsguard.functions import tagged_json
from oddsguard.functions.binding import bind_once, once
from oddsguard.functions.text import is_blank
from oddsguard.functions.times import is_iso_datetime, is_rfc3339
from oddsguard.operators.checking import check_events
from oddsguard.schemas import (
    EVENT_JSON_SCHEMA,
    EVENT_FIELDS,
    EVENT_TYPES,
    MIN_EVENT_ID_LENGTH,
    REQUIRED_FIELDS,
    SIDES,
)


def _with_json_members(records: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Add `members`: the requested payload fields as tagged JSON values, or null if the payload is not an object."""
    return records.select(
        "*", once(members=tagged_json.parse_members(F.col("payload"), field_names))
    )


def _collect_findings(checks: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, message) for message, condition in checks.items()))
    )


def _matches_enum(tagged: Column, values: list[Any]) -> Column:
    unsupported = [
        value for value in values if value is not None and not isinstance(value, str)
    ]
    if unsupported:
        raise ValueError(f"an enum may list only strings and null, not {unsupported}")
    matches_string = F.coalesce(
        tagged_json.string(tagged).isin([v for v in values if v is not None]),
        F.lit(False),
    )
    return (
        matches_string | tagged_json.is_missing(tagged)
        if None in values
        else matches_string
    )


def _strict_errors(fields: Column) -> Column:
    """Return a record's errors. If required fields are missing, report only those, as they cannot be validated."""

    def get_text(name: str) -> Column:
        return tagged_json.text(fields[name])

    price = tagged_json.number(fields["price"])
    size = tagged_json.number(fields["size"])
    missing_field_errors = _collect_findings(
        {
            f"missing required field: {name}": tagged_json.is_missing(fields[name])
            for name in REQUIRED_FIELDS
        }
    )
    # Error messages mapped to their failure conditions, in reporting order.
    value_errors = _collect_findings(
        {
            "source is blank": is_blank(get_text("source")),
            "event_type not in ['book', 'quote', 'trade']": ~_matches_enum(
                fields["event_type"], [*EVENT_TYPES]
            ),
            "event_id too short": F.length(get_text("event_id")) < MIN_EVENT_ID_LENGTH,
            "event_ts is not a valid ISO-8601 datetime": ~bind_once(
                tagged_json.string(fields["event_ts"]), is_iso_datetime
            ),
            "market_id is blank": is_blank(get_text("market_id")),
            "asset_id is blank": is_blank(get_text("asset_id")),
            "price is not numeric": price.isNull(),
            "price outside [0, 1]": ~price.between(0.0, 1.0),
            "size is not numeric": size.isNull()
            & ~tagged_json.is_missing(fields["size"]),
            "size is negative": size < 0.0,
            "side not in ['buy', 'sell']": ~_matches_enum(
                fields["side"], [*SIDES, None]
            ),
        }
    )
    return F.when(fields.isNull(), F.array(F.lit("record is not an object"))).otherwise(
        bind_once(
            missing_field_errors,
            lambda missing: F.when(F.size(missing) > 0, missing).otherwise(
                value_errors
            ),
        )
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each payload, adding `errors`, `valid`, `n_errors` and `reason` (the concatenated error messages)."""
    errors = _strict_errors(F.col("members"))
    validated = _with_json_members(records, EVENT_FIELDS).select(
        *records.columns, once(errors=errors)
    )
    return validated.withColumns(
        {
            "valid": F.size("errors") == 0,
            "n_errors": F.size("errors"),
            "reason": F.array_join("errors", "; "),
        }
    )


def _has_type(tagged: Column, types: str | list[str]) -> Column:
    types = [types] if isinstance(types, str) else types
    is_integer = F.coalesce(tagged_json.number(tagged) % 1 == 0, F.lit(False))
    return tagged_json.kind(tagged).isin(types) | (
        is_integer if "integer" in types else F.lit(False)
    )


def _has_format(tagged: Column, name: str) -> Column:
    if name != "date-time":
        raise ValueError(f"unsupported format: {name}")
    return F.when(tagged_json.is_string(tagged), is_rfc3339(tagged_json.string(tagged)))


# Validation predicate for each supported keyword. Null means the keyword does not apply to the value's type.
_KEYWORD_VALIDATORS: Mapping[str, Callable[[Column, Any], Column]] = {
    "type": _has_type,
    "enum": _matches_enum,
    "minLength": lambda tagged, length: F.length(tagged_json.string(tagged)) >= length,
    "maxLength": lambda tagged, length: F.length(tagged_json.string(tagged)) <= length,
    "pattern": lambda tagged, pattern: tagged_json.string(tagged).rlike(pattern),
    "format": _has_format,
    "minimum": lambda tagged, bound: tagged_json.number(tagged) >= float(bound),
    "maximum": lambda tagged, bound: tagged_json.number(tagged) <= float(bound),
    "exclusiveMinimum": lambda tagged, bound: tagged_json.number(tagged) > float(bound),
    "exclusiveMaximum": lambda tagged, bound: tagged_json.number(tagged) < float(bound),
}
_OBJECT_KEYWORDS = ("type", "properties", "required", "additionalProperties")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "title",
    "description",
    "$comment",
    "examples",
    "default",
)


def _schema_field_names(*schemas: Mapping[str, Any]) -> list[str]:
    names = (
        name
        for schema in schemas
        for keyword in ("properties", "required")
        for name in schema.get(keyword, ())
    )
    return list(dict.fromkeys(["source", *names]))


def _require_supported_schema(schema: Mapping[str, Any]) -> None:
    """Raise ValueError if the schema has an unsupported rule, which would otherwise be silently ignored."""
    unknown = {
        keyword for rules in schema.get("properties", {}).values() for keyword in rules
    } - _KEYWORD_VALIDATORS.keys()
    if unknown := (unknown | schema.keys() - _OBJECT_KEYWORDS) - set(
        _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    if schema.get("type", "object") != "object" or not isinstance(
        schema.get("additionalProperties", True), bool
    ):
        raise ValueError(
            "a schema must describe an object whose additionalProperties is true or false"
        )


def _schema_violations(fields: Column, schema: Mapping[str, Any]) -> Column:
    """Return a record's schema violations as an array of (field, keyword) structs."""
    _require_supported_schema(schema)
    properties = schema.get("properties", {})

    def build_violation(field: Column | str, keyword: str) -> Column:
        return F.struct(F.lit(field).alias("field"), F.lit(keyword).alias("keyword"))

    required_violations = [
        F.when(fields[name].isNull(), build_violation(name, "required"))
        for name in schema.get("required", ())
    ]
    property_violations = [
        F.when(
            fields[name].isNotNull()
            & ~_KEYWORD_VALIDATORS[keyword](fields[name], argument),
            build_violation(name, keyword),
        )
        for name, rules in properties.items()
        for keyword, argument in rules.items()
        if keyword in _KEYWORD_VALIDATORS
    ]
    violations = F.array_compact(F.array(*required_violations, *property_violations))
    if schema.get("additionalProperties") is False:
        extra_fields = F.array_except(
            F.json_object_keys("payload"), F.lit(list(properties))
        )
        violations = F.concat(
            violations,
            F.transform(
                extra_fields, lambda name: build_violation(name, "additionalProperties")
            ),
        )
    return F.when(fields.isNull(), F.array(build_violation("$", "type"))).otherwise(
        violations
    )


def schema_violations(
    records: DataFrame, schema: Mapping[str, Any] = EVENT_JSON_SCHEMA
) -> DataFrame:
    """Validate records against a flat JSON Schema, returning one row per record, field and violated keyword."""
    parsed = _with_json_members(records, _schema_field_names(schema))
    return parsed.select(
        "record_id", F.inline(_schema_violations(F.col("members"), schema))
    )


def schema_change_impact(
    records: DataFrame, current: Mapping[str, Any], proposed: Mapping[str, Any]
) -> DataFrame:
    """Count the records per `producer` that pass both schemas, only one, or neither. Each record is parsed once.

    The producer is the record's source if that is a JSON string, and otherwise 'unknown'.
    """
    fields = F.col("members")
    passes_current = F.col("now")
    passes_proposed = F.col("then")
    validated = _with_json_members(
        records, _schema_field_names(current, proposed)
    ).select(
        F.coalesce(tagged_json.string(fields["source"]), F.lit("unknown")).alias(
            "producer"
        ),
        once(
            now=F.size(_schema_violations(fields, current)) == 0,
            then=F.size(_schema_violations(fields, proposed)) == 0,
        ),
    )
    return validated.groupBy("producer").agg(
        F.count("*").alias("n_records"),
        F.count_if(passes_current & passes_proposed).alias("pass_both"),
        F.count_if(passes_current & ~passes_proposed).alias("newly_failing"),
        F.count_if(~passes_current & passes_proposed).alias("newly_passing"),
        F.count_if(~passes_current & ~passes_proposed).alias("fail_both"),
    )


def validator_agreement(records: DataFrame) -> DataFrame:
    """Count records by their streaming, strict and schema validation results to compare what each validator accepts."""
    fields = F.col("members")
    return (
        _with_json_members(check_events(records), EVENT_FIELDS)
        .groupBy(
            F.coalesce("reject_reason", F.lit("accepted")).alias("stream_verdict"),
            (F.size(_strict_errors(fields)) == 0).alias("strict_valid"),
            (F.size(_schema_violations(fields, EVENT_JSON_SCHEMA)) == 0).alias(
                "schema_valid"
            ),
        )
        .agg(
            F.count("*").alias("n_records"), F.min("record_id").alias("first_record_id")
        )
    )
