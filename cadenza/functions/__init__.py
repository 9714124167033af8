"""Column expressions used by the loads: JSON typing, time conversion, text narrowing."""

from cadenza.functions.json import (
    field,
    first_fields,
    first_value,
    is_falsy,
    is_fraction,
    is_json_integer,
    is_json_number,
    is_json_string,
    is_one_object,
    is_truthy,
    json_decimal,
    json_double,
    json_int,
    json_long,
    json_text,
    json_type,
    parse_wrapped,
    raw_text,
    value_text,
)
from cadenza.functions.text import (
    bounded_text,
    empty_to_null,
    folded_name,
    int_from_text,
    is_int_text,
    narrow_decimal,
    narrow_short,
    strip_quotes,
)
from cadenza.functions.time import (
    calendar_columns,
    epoch_ms_to_seconds,
    epoch_ms_to_timestamp,
    epoch_seconds_to_utc,
    format_timestamp,
    is_weekday,
    iso_week,
    to_zone,
)

__all__ = [
    "bounded_text", "calendar_columns", "empty_to_null", "epoch_ms_to_seconds",
    "epoch_ms_to_timestamp", "epoch_seconds_to_utc", "field", "first_fields", "first_value",
    "folded_name", "format_timestamp", "int_from_text", "is_falsy", "is_fraction", "is_int_text", "is_json_integer",
    "is_json_number", "is_json_string", "is_one_object", "is_truthy", "is_weekday",
    "iso_week", "json_decimal", "json_double", "json_int", "json_long", "json_text",
    "json_type", "narrow_decimal", "narrow_short", "parse_wrapped", "raw_text",
    "strip_quotes", "to_zone", "value_text",
]
