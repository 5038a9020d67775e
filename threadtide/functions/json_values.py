"""Parse raw JSON posts with schema drift: fields may be added, removed or change type.

Each object is parsed into a map from key to VARIANT. This distinguishes cases that a typed schema
would conflate: an absent field (SQL null), JSON null, NaN, and a value of an unexpected type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    format_string,
    from_json,
    get,
    is_variant_null,
    isnan,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from threadtide.functions.arrays import bind_once
from threadtide.functions.text import parse_digits

# Epoch seconds beyond this overflow a Spark timestamp.
MAX_EPOCH_SECONDS = (2**63 - 1) // 10**6

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Spark accepts INF and Infinity as well as NaN. No other unquoted token contains a capital I.
UNQUOTED_INFINITY_PATTERN = rf'^(?:[^"I]++|{_JSON_STRING_PATTERN})*+I'
NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)([0-9.eE+-]++)'


def parse_line(line: Column) -> Column:
    """Parse `line` into a single-element array, or an empty array if it is not exactly one JSON object."""
    # Spark stops parsing after the first value. Wrap the line in an array to detect trailing content:
    # the second and final element must be a sentinel that the line itself cannot contain.
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(',{"'), sentinel, lit('":0}]'))
    has_infinity = (line.contains("INF") | line.contains("Infinity")) & line.rlike(
        UNQUOTED_INFINITY_PATTERN
    )
    parsed = from_json(
        when(~has_infinity, wrapped),
        "array<map<string,variant>>",
        {"allowSingleQuotes": "false"},
    )
    valid = F.filter(
        array(parsed),
        lambda objects: (size(objects) == 2)
        & get(objects, 0).isNotNull()
        & get(objects, 1)[sentinel].isNotNull(),
    )
    return transform(valid, lambda objects: _deduplicate_keys(objects[0]))


def _deduplicate_keys(fields: Column) -> Column:
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, fields).otherwise(map_from_entries(last_entries))


def _has_variant_type(value: Column, type_name: str) -> Column:
    return schema_of_variant(value).startswith(type_name)


def _is_number(value: Column) -> Column:
    return (
        _has_variant_type(value, "BIGINT")
        | _has_variant_type(value, "DECIMAL")
        | _has_variant_type(value, "DOUBLE")
    )


def is_nan(value: Column) -> Column:
    return _has_variant_type(value, "DOUBLE") & isnan(value.try_cast("double"))


def is_missing(value: Column) -> Column:
    """Return true if the field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def strict_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(_has_variant_type(value, "STRING"), value.try_cast("string"))


def strict_integer(value: Column, data_type: str = "bigint") -> Column:
    """Return the value if it is a JSON integer that fits `data_type`, otherwise null."""
    return when(_has_variant_type(value, "BIGINT"), value.try_cast(data_type))


def to_integer(value: Column, *, signed: bool = True) -> Column:
    """Cast a number or digit string to an integer, truncating any fraction. Other values become null."""
    return when(_is_number(value), value.try_cast("bigint")).otherwise(
        parse_digits(strict_string(value), signed=signed)
    )


def to_epoch(value: Column) -> Column:
    """Convert a number or digit string to epoch seconds. Invalid or out-of-range values become null."""
    seconds = to_integer(value, signed=False)
    return when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def to_boolean(value: Column) -> Column:
    """Cast a boolean or number to a boolean, treating nonzero as true. NaN and other types become null."""
    return when(_has_variant_type(value, "BOOLEAN"), value.try_cast("boolean")).when(
        _is_number(value) & ~is_nan(value), value.try_cast("double") != 0
    )


def _extract_raw_json(line: Column, field_name: Column) -> Column:
    """Extract a field's JSON text, preserving the number formatting and key order of `line`.

    Spark's parsers reformat numbers, so each is temporarily quoted and wrapped in sentinels.
    """
    sentinel = concat(lit("#"), F.hex(xxhash64(line)))
    escaped_line = regexp_replace(
        line, lit(NEXT_NUMBER_PATTERN), format_string('$1"%1$s$2%1$s"', sentinel)
    )
    text = bind_once(from_json(escaped_line, "map<string,string>"), _deduplicate_keys)[
        field_name
    ]
    return regexp_replace(text, format_string('"?%s"?', sentinel), "")


def to_string(value: Column, line: Column, field_name: Column) -> Column:
    """Convert a field of `line` to text: strings unchanged, null for null and NaN, and raw JSON for other values."""

    def restore_formatting(text: Column) -> Column:
        needs_raw_json = text.rlike(r"^(?:[-0-9]|[\[{][^\]}])") & ~_has_variant_type(
            value, "STRING"
        )
        return when(needs_raw_json, _extract_raw_json(line, field_name)).when(
            ~(text.contains("NaN") & is_nan(value)), text
        )

    return bind_once(value.try_cast("string"), restore_formatting)


def to_csv_cell(value: Column, for_nan: Column) -> Column:
    """Format the value for CSV export, using True, False and None. Return null only if the field is absent."""

    def format_cell(text: Column) -> Column:
        # Variant type checks are slow, so only run them when the text is ambiguous.
        return (
            when(
                text.isin("true", "false") & _has_variant_type(value, "BOOLEAN"),
                translate(text, "tf", "TF"),
            )
            .when(text.contains("NaN") & is_nan(value), for_nan)
            .otherwise(text)
        )

    return when(is_variant_null(value), "None").otherwise(
        bind_once(value.try_cast("string"), format_cell)
    )


def to_json_text(value: Column) -> Column:
    """Serialize the value to JSON, leaving NaN unquoted so it does not become a string."""
    return bind_once(
        to_json(value),
        lambda text: when(text.contains("NaN") & is_nan(value), "NaN").otherwise(text),
    )
