"""The JSON form of a reading: ``{"organizationId":7,"value":250,"timestamp":"..."}``."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    ltrim,
    map_entries,
    octet_length,
    overlay,
    reflect,
    regexp_replace,
    repeat,
    rpad,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from carbontally.functions.coercion import JSON_NUMBER_PATTERN
from carbontally.functions.json_scan import parse_top_level_members

# JSON keys shared by producers and consumers.
ORGANIZATION_KEY = "organizationId"
VALUE_KEY = "value"
TIME_KEY = "timestamp"

# Nearly all readings are written by a serializer in this format. A match guarantees valid JSON,
# and extracting the fields as substrings costs a third of a full parse.
_FAST_PATH_PATTERN = (
    rf'\A\{{"{ORGANIZATION_KEY}": ?{JSON_NUMBER_PATTERN}, ?"{VALUE_KEY}": ?{JSON_NUMBER_PATTERN}'
    rf'(?:, ?"{TIME_KEY}": ?"[0-9TZ:.-]*")?\}}\z'
)
_OBJECT_START_PATTERN = r"\A[ \t\n\r]*\{"
# Shorter strings cannot hit any of the limits of Spark's JSON parser.
_LONG_TEXT_THRESHOLD = 500


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters reuse their values.

    Catalyst pushes a filter through a projection by inlining the projection's expressions, which
    would parse every string several times. It cannot push a filter through a generator.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(fields)))


@cache
def _cached_scan_expression(column: str) -> Column:
    """Return the JSON scan expression, cached across micro-batches because it takes hundreds of calls to build."""
    return parse_top_level_members(col(column))


def _with_parsed_json(rows: DataFrame, column: str) -> DataFrame:
    """Parse each JSON string with the cheapest of three strategies that can handle it.

    ``_usual`` flags fast-path matches. Otherwise ``_document`` is an array whose first element is the parsed object.
    ``try_parse_json`` ignores anything after the first value, so the string is wrapped in an array with its own hash
    as a trailing sentinel, and is accepted only if the parser reaches that sentinel. A long string may have failed
    only because of the parser's limits, so it falls back to a scan that populates ``_members``.
    """
    rows = rows.withColumn(
        "_usual", coalesce(col(column).rlike(_FAST_PATH_PATTERN), lit(False))
    )
    text = when(~col("_usual"), col(column))
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    parsed = rows.withColumn(
        "_document", when(text.rlike(_OBJECT_START_PATTERN), wrapped)
    )
    reached_end = try_variant_get("_document", "$[1]", "long") == sentinel
    needs_scan = col("_document").isNull() & (octet_length(text) > _LONG_TEXT_THRESHOLD)
    return parsed.withColumns(
        {
            "_document": when(text.isNotNull() & reached_end, col("_document")),
            "_members": when(needs_scan, _cached_scan_expression(column)),
        }
    )


def _json_type(value: Column) -> Column:
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(sql_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(sql_type))
        .when(sql_type == "VOID", "null")
        .when(value.isNotNull(), "number")
    )


def with_wire_fields(rows: DataFrame, column: str) -> DataFrame:
    """Extract the top-level fields from JSON strings without casting them.

    Adds ``is_object`` (strict JSON, no duplicate keys), ``organization_text``, ``organization_is_number``,
    ``value_text``, ``value_is_number``, ``has_time`` and ``time_text``.
    """
    text = col(column)
    is_fast_path = col("_usual")

    def get_parsed_field(key: str, data_type: str) -> Column:
        return try_variant_get("_document", f"$[0].{key}", data_type)

    def get_scanned_field(key: str) -> Column:
        return get("_members", array_position("_members.key", key).cast("int") - 1)

    def get_slow_path_text(key: str) -> Column:
        return coalesce(get_parsed_field(key, "string"), get_scanned_field(key)["text"])

    def get_field_text(key: str, position: int) -> Column:
        prefix = substring_index(substring_index(text, "}", 1), ",", position)
        return when(is_fast_path, ltrim(substring_index(prefix, ":", -1))).otherwise(
            get_slow_path_text(key)
        )

    def is_number(key: str) -> Column:
        return is_fast_path | coalesce(
            _json_type(get_parsed_field(key, "variant")), get_scanned_field(key)["type"]
        ).eqNullSafe("number")

    ends_with_time = text.endswith('"}')
    last_string = substring_index(substring_index(text, '"', -2), '"', 1)
    has_time_key = (
        get_parsed_field(TIME_KEY, "variant").isNotNull()
        | get_scanned_field(TIME_KEY).isNotNull()
    )
    return (
        _with_parsed_json(rows, column)
        .withColumns(
            {
                "is_object": is_fast_path
                | col("_document").isNotNull()
                | col("_members").isNotNull(),
                "organization_text": get_field_text(ORGANIZATION_KEY, 1),
                "organization_is_number": is_number(ORGANIZATION_KEY),
                "value_text": get_field_text(VALUE_KEY, 2),
                "value_is_number": is_number(VALUE_KEY),
                "has_time": when(is_fast_path, ends_with_time).otherwise(has_time_key),
                "time_text": when(is_fast_path & ends_with_time, last_string).otherwise(
                    get_slow_path_text(TIME_KEY)
                ),
            }
        )
        .drop("_usual", "_document", "_members")
    )


def with_shape(rows: DataFrame, column: str) -> DataFrame:
    """Add ``shape``: the JSON object's sorted top-level keys with their types, or ``invalid``."""
    text = col(column)
    is_fast_path = col("_usual")
    entries = map_entries(try_variant_get("_document", "$[0]", "map<string,variant>"))
    field_types = coalesce(
        transform(
            entries, lambda entry: array(entry["key"], _json_type(entry["value"]))
        ),
        transform("_members", lambda member: array(member["key"], member["type"])),
    )
    pairs = transform(
        sort_array(field_types), lambda key_and_type: array_join(key_and_type, ":")
    )
    shape = (
        when(
            is_fast_path & text.endswith('"}'),
            f"{{{ORGANIZATION_KEY}:number,{TIME_KEY}:string,{VALUE_KEY}:number}}",
        )
        .when(is_fast_path, f"{{{ORGANIZATION_KEY}:number,{VALUE_KEY}:number}}")
        .otherwise(
            coalesce(concat(lit("{"), array_join(pairs, ","), lit("}")), lit("invalid"))
        )
    )
    return (
        _with_parsed_json(rows, column)
        .withColumn("shape", shape)
        .drop("_usual", "_document", "_members")
    )


def _with_plain_decimal(rows: DataFrame, value: Column) -> DataFrame:
    """Add ``_decimal``: the shortest round-trip representation of a finite double, without an exponent.

    Before Java 19 a cast emits redundant digits, so formatting uses Jackson, which ships with Spark.
    Jackson always emits at least two digits, although one is enough for some of the smallest doubles.
    """
    magnitude = F.abs(value)
    shortest = col("_shortest")
    is_safe_integer = (value % 1 == 0) & (magnitude < 2.0**53)
    one_digit = format_string("%.0E", magnitude)
    formatted = when(
        (magnitude < 1e-321) & (one_digit.cast("double") == magnitude), one_digit
    ).otherwise(
        reflect(
            lit("com.fasterxml.jackson.core.io.NumberOutput"),
            lit("toString"),
            magnitude,
            lit(True),
        )
    )

    digits = regexp_replace(shortest, r"\.|0*E.*", "")
    point_pos = substring_index(shortest, "E", -1).try_cast("int") + 1
    unsigned = (
        when(~shortest.contains("E"), shortest)
        .when(point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits))
        .when(point_pos >= length(digits), rpad(digits, point_pos, "0"))
        .otherwise(overlay(digits, lit("."), point_pos + 1, lit(0)))
    )
    signed = concat(when(value < 0, "-").otherwise(""), unsigned)
    decimal = when(is_safe_integer, value.try_cast("long").cast("string")).otherwise(
        signed
    )
    return (
        rows.withColumn("_shortest", when(~is_safe_integer, formatted))
        .withColumn("_decimal", decimal)
        .drop("_shortest")
    )


def with_payload(
    readings: DataFrame, event_time: Column | None = None, whole_values: bool = False
) -> DataFrame:
    """Serialize each ``organization_id`` and finite ``emission_value`` into a JSON ``payload`` column.

    ``event_time`` is an optional string column to include as the event timestamp. Set ``whole_values`` if all
    values are integers, to skip computing the shortest round-trip representation.
    """
    value = col("emission_value")
    if whole_values:
        int64_text = when(F.abs(value) < 2.0**63, value.try_cast("long").cast("string"))
        readings = readings.withColumn(
            "_decimal",
            coalesce(int64_text, format_string("%.0f", value.cast("double"))),
        )
    else:
        readings = _with_plain_decimal(readings, value)
    parts = [
        lit(f'{{"{ORGANIZATION_KEY}":'),
        col("organization_id").cast("string"),
        lit(f',"{VALUE_KEY}":'),
        col("_decimal"),
    ]
    if event_time is not None:
        parts += [lit(f',"{TIME_KEY}":"'), event_time, lit('"')]
    return readings.withColumn("payload", concat(*parts, lit("}"))).drop("_decimal")
