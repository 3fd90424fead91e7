"""Parse a JSON object of any size and depth with built-in array functions.

Spark's parser is limited to about 1,000 nesting levels or digits, 50,000 characters per key and 20 million per string.
This scanner has no such limits. It validates every nested value but omits it from the result.

Spark arrays are immutable, so a stack would be copied on every push. The scanner only needs the nesting depth before
each token. Sorting by depth makes the tokens directly inside each array or object contiguous, so one non-recursive
regex validates them all, and the n-th opening bracket matches the n-th closing one. This takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    call_function,
    concat,
    forall,
    get,
    instr,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_parse_json,
    when,
    zip_with,
)

from carbontally.functions.coercion import JSON_NUMBER_PATTERN

# Repeated groups use possessive quantifiers, which Java matches iteratively rather than recursively.
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
# A key token includes its colon. At the first invalid token, the remaining input is consumed as one empty token.
_TOKEN_PATTERN = rf"(?s)\G{_WHITESPACE_PATTERN}(?:({_STRING_PATTERN}(?:{_WHITESPACE_PATTERN}:)?+|{JSON_NUMBER_PATTERN}|true|false|null|[\[\]{{}},])|.++)"
_STRING_SEGMENT_PATTERN = r"[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\."
_LONE_SURROGATE_PATTERN = r"\A\\u[dD][89a-fA-F]..\z"

# Structure is encoded as one character per token: k for a key, v for a string, number or literal, else the token itself.
_VALUE_PATTERN = r"[v\[{]"
_STRUCTURE_PATTERN = rf"\A\{{(?:(?:k{_VALUE_PATTERN}(?:,k{_VALUE_PATTERN})*+)?+\}}|(?:{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+)?+\])++\z"
_POSITION_BITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def _nesting_depths(tokens: Column) -> Column:
    """Return the nesting depth before each token, using a prefix sum whose stride doubles at each step."""
    token_count = size(tokens)
    depth_deltas = transform(
        tokens,
        lambda token: when(token.isin(*"[{"), 1)
        .when(token.isin(*"]}"), -1)
        .otherwise(0),
    )

    def shift_right(values: Column, offset: Column) -> Column:
        return F.slice(concat(array_repeat(lit(0), offset), values), 1, token_count)

    def add_shifted_sums(sums: Column, step: Column) -> Column:
        return zip_with(
            sums,
            shift_right(sums, call_function("shiftleft", lit(1), step)),
            lambda a, b: a + b,
        )

    return aggregate(
        sequence(lit(0), log2(token_count).cast("int")),
        shift_right(depth_deltas, lit(1)),
        add_shifted_sums,
    )


def _sort_by_depth(tokens: Column) -> Column:
    """Sort tokens by nesting depth, then position. Return null if any token follows the first top-level value."""
    sort_keys = transform(
        _nesting_depths(tokens),
        lambda depth, index: shiftleft(depth.cast("long"), _POSITION_BITS) + index,
    )

    def reorder_tokens(sorted_keys: Column) -> Column:
        sorted_tokens = transform(
            sorted_keys,
            lambda key: get(tokens, key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")),
        )
        return when(get(sorted_keys, 1) == 2**_POSITION_BITS + 1, sorted_tokens)

    return _let(sort_array(sort_keys), reorder_tokens)


def _encode_structure(tokens: Column) -> Column:
    def encode_token(token: Column) -> Column:
        return (
            when(token == "", "?")
            .when(token.isin(*"[]{},"), token)
            .when(token.endswith(":"), "k")
            .otherwise("v")
        )

    return array_join(transform(tokens, encode_token), "")


def _unescape_segment(piece: Column) -> Column:
    unescaped = try_parse_json(concat(lit('"'), piece, lit('"'))).try_cast("string")
    return when(piece.startswith("\\"), unescaped).otherwise(piece)


def _decode_string(
    token: Column, decode_segment: Callable[[Column], Column] = _unescape_segment
) -> Column:
    """Decode a string or key token by converting each escape sequence and literal segment, then concatenating them."""
    segments = regexp_extract_all(
        regexp_extract(token, r'(?s)\A"(.*)"', 1), lit(_STRING_SEGMENT_PATTERN), 0
    )
    return array_join(transform(segments, decode_segment), "")


def _has_unique_keys(tokens: Column) -> Column:
    """Check that no object has duplicate keys, regardless of escaping. ``tokens`` must be sorted by depth."""

    def normalize_segment(piece: Column) -> Column:
        # UTF-8 cannot represent lone surrogates, so decoding would make them all compare equal.
        return when(piece.rlike(_LONE_SURROGATE_PATTERN), lower(piece)).otherwise(
            F.hex(_unescape_segment(piece))
        )

    def serialize_token(token: Column) -> Column:
        return when(
            token.endswith(":"),
            concat(lit(",k"), _decode_string(token, normalize_segment)),
        ).when(token == "}", ";")

    keys_per_object = transform(
        split(array_join(transform(tokens, serialize_token), ""), ";"),
        lambda keys: split(keys, ","),
    )
    return forall(
        keys_per_object, lambda keys: size(array_distinct(keys)) == size(keys)
    )


def _build_member(key: Column, value: Column) -> Column:
    first_char = substring(value, 1, 1)
    json_type = (
        when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    text = when(first_char == '"', _decode_string(value)).when(
        ~first_char.isin("[", "{", "n"), value
    )
    return struct(
        _decode_string(key).alias("key"), json_type.alias("type"), text.alias("text")
    )


def _members(tokens: Column, structure: Column) -> Column:
    brackets_match = translate(structure, "[{]}kv,", "]}") == translate(
        structure, "[{kv,", ""
    )
    # The top-level object comes first, with three tokens per member.
    member_count = call_function("div", instr(structure, "}") - 1, lit(3)).cast("int")
    members = transform(
        F.slice(tokens, 1, member_count),
        lambda _, index: _build_member(
            get(tokens, 3 * index + 1), get(tokens, 3 * index + 2)
        ),
    )
    return when(
        structure.rlike(_STRUCTURE_PATTERN) & brackets_match & _has_unique_keys(tokens),
        members,
    )


def parse_top_level_members(text: Column) -> Column:
    """Return the ``key``, ``type`` and ``text`` of each member of a strict JSON object, or null for any other input.

    Strict means RFC 8259, with no duplicate keys in any object. Keys and strings are unescaped, numbers keep their
    original text, and ``text`` is null for arrays, objects and nulls.
    """
    tokens = _let(regexp_extract_all(text, lit(_TOKEN_PATTERN), 1), _sort_by_depth)
    return _let(
        tokens,
        lambda tokens: _let(
            _encode_structure(tokens), lambda structure: _members(tokens, structure)
        ),
    )
