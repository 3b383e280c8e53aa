"""Strict parsing and casting of JSON values.

Spark's built-in casts are lenient: they coerce `true` to 1, `7.6` to 7 and `41` to a string. These
converters take a variant and return null unless it has the expected type, so that callers can
distinguish missing values from invalid ones.
"""

from __future__ import annotations

from collections.abc import Iterable

_STRICT_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_PLAIN_NUMBER_PATTERN = r"r'^-?[0-9]+(\.[0-9]+)?\z'"
_ISO_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
_NONZERO_FRACTION_PATTERN = r"r'\.0*[1-9][0-9]*\z'"
# Skips punctuation, strings and integers, then captures the next numeric literal with a fraction or exponent.
_NEXT_FLOAT_PATTERN = (
    r"""r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)([-+.0-9eE]++)'"""
)


def parse_members(json_text: str) -> str:
    """Build a single-row generator yielding a key-to-variant map, or null if `json_text` is not a JSON object."""
    return _parse(json_text, "map<string, variant>")


def parse_object(json_text: str, keys: Iterable[str]) -> str:
    """Build a single-row generator yielding a struct with one variant per key.

    The struct is null if `json_text` is not a JSON object.
    """
    fields = ", ".join(f"{key}: variant" for key in (*keys, "_sentinel"))
    return _parse(json_text, f"struct<{fields}>")


def is_present(value: str) -> str:
    """Check whether the value exists and is not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def json_type(value: str) -> str:
    """Return the value's JSON type name: string, number, boolean, array, object or null."""
    return (
        f"element_at(map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        f" 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'VOI', 'null'),"
        f" left(schema_of_variant({value}), 3))"
    )


def get_member(value: str, key: str) -> str:
    """Return the variant at `key`, or null if `value` is not an object or the key is absent."""
    return f"try_variant_get({value}, '$.{key}')"


def as_text(value: str) -> str:
    """Return a JSON string unchanged, or null for any other type."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS string), NULL)"


def as_date(value: str) -> str:
    """Cast a YYYY-MM-DD string to a date, or return null if it is invalid."""
    text = f"cast({value} AS string)"
    return f"if({text} RLIKE {_ISO_DATE_PATTERN}, try_cast({text} AS date), NULL)"


def as_decimal(value: str, data_type: str, *, allow_quoted: bool = False) -> str:
    """Cast a number to the decimal type, rounding half away from zero, or return null on overflow."""
    return (
        f"if({_is_number(value, allow_quoted)}, try_cast({value} AS {data_type}), NULL)"
    )


def as_integer(
    value: str, data_type: str = "bigint", *, allow_quoted: bool = False
) -> str:
    """Cast a number in any notation to the integer type, or return null if it is fractional or overflows."""
    decimal_expr = f"try_cast({value} AS decimal(38,19))"
    # The decimal cast rounds, so detect tiny fractions from the value's string and double representations.
    is_integral = f"cast({value} AS string) NOT RLIKE {_NONZERO_FRACTION_PATTERN} AND try_cast({value} AS double) % 1 = 0"
    return (
        f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_cast({value} AS {data_type})"
        f" WHEN {_is_number(value, allow_quoted)} AND {is_integral}"
        f" THEN try_cast({decimal_expr} AS {data_type}) END"
    )


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_cast({value} AS array<variant>)"


def as_id_set(value: str) -> str:
    """Return the distinct ids in a JSON array, or null if any element is not an integer."""
    ids = f"transform({as_array(value)}, element -> {as_integer('element')})"
    return f"array_distinct(get(filter(array({ids}), ids -> forall(ids, id -> id IS NOT NULL)), 0))"


def extract_array_objects(document: str, key: str) -> str:
    """Extract the JSON text of each object in the array at `key`, preserving numeric literals exactly.

    Spark would round-trip fractional numbers through a double, so they are masked as prefixed strings
    during parsing. The prefix includes the document's own hash to avoid collisions with its content.
    """
    prefix = f"""'"numeral', xxhash64({document}), ':'"""
    masked = f"""regexp_replace({document}, {_NEXT_FLOAT_PATTERN}, concat('$1', {prefix}, '$2"'))"""
    unmasked = f"""regexp_replace(copy, concat({prefix}, '([^"]++)"'), '$1')"""
    return f"transform(from_json({masked}, '{key} array<string>').{key}, copy -> {unmasked})"


def _parse(json_text: str, schema: str) -> str:
    """Build a single-row generator that parses `json_text` with `schema`.

    Yields null unless the input is exactly one JSON object. Spark ignores anything after the first
    value, so the input is wrapped in an array, followed by a sentinel it cannot contain, and the array
    must hold only those two elements. Using a generator prevents the optimizer from inlining the
    parse into every downstream filter.
    """
    sentinel = f"xxhash64({json_text})"
    wrapped_json = (
        f"""concat('{{"pair":[', {json_text}, ',{{"_sentinel":', {sentinel}, '}}]}}')"""
    )
    is_valid = (
        "parsed.corrupt IS NULL AND array_size(parsed.pair) = 2"
        f" AND try_cast(get(parsed.pair, 1)._sentinel AS bigint) = {sentinel}"
    )
    return (
        f"explode(transform(array(from_json({wrapped_json}, 'pair array<{schema}>, corrupt string', {_STRICT_PARSER_OPTIONS})),"
        f" parsed -> if({is_valid}, get(parsed.pair, 0), NULL)))"
    )


def _is_number(value: str, allow_quoted: bool) -> str:
    is_numeric_type = f"left(schema_of_variant({value}), 3) IN ('BIG', 'DEC', 'DOU')"
    if allow_quoted:
        return f"({is_numeric_type} OR cast({value} AS string) RLIKE {_PLAIN_NUMBER_PATTERN})"
    return is_numeric_type
