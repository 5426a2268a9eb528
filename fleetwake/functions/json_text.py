"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores content after the first value, reports type mismatches the
same way as syntax errors, and turns the number ``41.8750`` into the string ``41.875``. These
helpers work around those limitations while still parsing clean input only once.
"""

import functools
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from fleetwake.schemas import STRING, VARIANT, extend_schema, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Regexes for a JSON number followed by a value delimiter, and for a JSON string.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'

# These markers are Unicode noncharacters, which are reserved for internal use.
_NUMBER_MARK = "\ufdd0"
_STRING_MARK = "\ufdd1"

# Randomise the key so that input cannot spoof the envelope.
_SENTINEL_KEY = f"s{secrets.token_hex(8)}"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return transform(array(value), func)[0]


def _parse_with_sentinel(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``[text, sentinel]``. The sentinel comes second only if ``text`` is a single value."""
    element_schema = (
        extend_schema(schema, **{_SENTINEL_KEY: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    envelope_schema = record(**{_SENTINEL_KEY: ArrayType(element_schema)}, flaw=STRING)
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_parse(envelope: Column) -> Column:
    values = envelope[_SENTINEL_KEY]
    return (
        envelope.flaw.isNull()
        & (size(values) == 2)
        & get(values, 1)[_SENTINEL_KEY].isNotNull()
    )


def parse_strict(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` with ``schema``, returning null on malformed JSON or any type mismatch."""

    def unwrap(envelope: Column) -> Column:
        value = get(envelope[_SENTINEL_KEY], 0)
        payload = (
            value.dropFields(_SENTINEL_KEY) if isinstance(schema, StructType) else value
        )
        return when(_is_valid_parse(envelope), payload)

    return let(_parse_with_sentinel(text, schema), unwrap)


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object."""
    return parse_strict(text, record(any_field=STRING)).isNotNull()


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: str,
    schema: StructType,
    verbatim: Sequence[str] = (),
) -> DataFrame:
    """Parse the column ``text`` into ``output_col``, which is null unless it is a JSON object.

    Fields with a type mismatch become null. Numbers under ``verbatim`` keys, which must be string
    fields, keep their original formatting. The struct ends with an always-null sentinel field.
    """
    envelope, value = _build_parse_steps(text, schema, tuple(verbatim))
    return (
        df.withColumn("_envelope", envelope)
        .withColumn(output_col, value)
        .drop("_envelope")
    )


@functools.cache
def _build_parse_steps(
    column: str, schema: StructType, verbatim: tuple[str, ...]
) -> tuple[Column, Column]:
    """Return the fast-path parse and an expression that selects its value or the fallback's."""
    text, envelope = col(column), col("_envelope")
    use_fast_path, fallback = _is_valid_parse(envelope), envelope
    if verbatim:
        for key in verbatim:
            use_fast_path &= ~_may_be_reformatted(
                text, key, get(envelope[_SENTINEL_KEY], 0)[key]
            )
        fallback = _parse_with_sentinel(quote_numbers(text, verbatim), schema)
    fast_value, fallback_value = (
        get(parsed[_SENTINEL_KEY], 0) for parsed in (envelope, fallback)
    )
    result = when(use_fast_path, fast_value).when(is_object(text), fallback_value)
    return _parse_with_sentinel(text, schema), result


def _may_be_reformatted(text: Column, key: str, parsed: Column) -> Column:
    """Check whether ``key`` may hold an unquoted number that the parser reformatted.

    Integers other than ``-0`` keep their formatting, so most values skip the regex search.
    The pattern starts with the key because a literal prefix lets the regex engine skip ahead.
    """
    is_candidate = parsed.contains(".") | (parsed == "0") | parsed.contains("Infinity")
    return parsed.isNotNull() & is_candidate & text.rlike(rf'"{key}"\s*+:\s*+[-\d]')


def quote_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote numeric values under the given keys so that parsing preserves their formatting."""
    key_pattern = "|".join(keys)
    # Strip whitespace before colons first: a pattern with the literal prefix ": runs twice as fast.
    has_space = greatest(*[text.contains(f"{whitespace}:") for whitespace in " \t\n\r"])
    normalised = when(
        has_space, regexp_replace(text, rf'("(?:{key_pattern})")\s+:', "$1:")
    )
    unquoted_pattern = rf'":(?=\s*[-\d])(?<="(?:{key_pattern})":)\s*({_NUMBER_PATTERN})'
    return regexp_replace(normalised.otherwise(text), unquoted_pattern, '":"$1"')


def only_text(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_at_path(text: Column, path: Sequence[str], schema: DataType) -> Column:
    """Extract the value at the nested key ``path`` using ``parse_strict``."""
    for key in reversed(path):
        schema = record(**{key: schema})
    value = parse_strict(text, schema)
    for key in path:
        value = value[key]
    return value


def string_at_path(text: Column, path: Sequence[str], parsed: Column) -> Column:
    """Return ``parsed``, the string field read from ``path``, or null if it wasn't a JSON string.

    Spark coerces any JSON value to text when reading a string field. Variants preserve types but
    are slow, so ``text`` is reparsed only if the value looks like another type.
    """
    needs_type_check = parsed.rlike(r'\A(?:[-\d{\["]|true\z|false\z|Infinity\z)')
    return when(
        needs_type_check, let(parse_at_path(text, path, VARIANT), only_text)
    ).otherwise(parsed)


def extract_raw_objects(text: Column, path: Sequence[str]) -> Column:
    """Return the array at ``path`` with objects as JSON strings and all other elements as null.

    Spark strips quotes from strings and reformats numbers, so all numbers and any strings that
    look like objects are marked before parsing and restored afterwards.
    """
    marked = regexp_replace(text, r'"(?=\{|\\u007[bB])', f'"{_STRING_MARK}')
    marked = _replace_numbers(marked, f'"{_NUMBER_MARK}$2"')
    return transform(
        parse_at_path(marked, path, ArrayType(STRING)),
        lambda element: when(
            element.startswith("{"),
            regexp_replace(element, f'"{_NUMBER_MARK}([^"]++)"|{_STRING_MARK}', "$1"),
        ),
    )


def _replace_numbers(text: Column, replacement: str) -> Column:
    """Replace every number outside strings; ``$2`` in ``replacement`` is the number."""
    return regexp_replace(
        text,
        rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})',
        f"$1 {replacement}",
    )


def partial_json_shape(text: Column) -> Column:
    """Normalise only the values under simple keys, as a fast first pass for ``json_shape``."""
    value_pattern = (
        rf'":(?<=\w":) ?(?:(")[\w .:+-]*"|{_NUMBER_PATTERN}|(?=(")){_STRING_PATTERN})'
    )
    return regexp_replace(text, value_pattern, '":$1$2 0$1$2')


def json_shape(text: Column) -> Column:
    """Replace every string value in ``text`` with an empty string and every number with zero.

    Keys, types and syntax errors are preserved, so a whole feed reduces to a few distinct shapes.
    """
    keys_and_syntax = rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+)'
    return _replace_numbers(
        regexp_replace(text, keys_and_syntax + _STRING_PATTERN, '$1""'), "0"
    )


def json_shape_fields(object_shape: Column) -> Column:
    """Return each field's ``name``, ``json_type`` and ``value``, keeping the last entry per key."""

    def deduplicate_keys(entries: Column) -> Column:
        reversed_entries = reverse(entries)
        return F.filter(
            reversed_entries,
            lambda entry, i: array_position(reversed_entries["key"], entry["key"])
            == i + 1,
        )

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value == "0", "number")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("boolean")
        )
        return struct(
            entry["key"].alias("name"),
            json_type.alias("json_type"),
            value.alias("value"),
        )

    entries = map_entries(parse_strict(object_shape, MapType(STRING, STRING)))
    return transform(let(entries, deduplicate_keys), describe_field)
