"""Parse movie JSON payloads into typed columns.

A field is *missing* if it is absent or JSON null, or if the payload is not a JSON object. Any other value that
cannot be cast to its column type is *invalid*. Both are parsed as null without affecting other fields.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from reeltide.functions import json_values
from reeltide.schemas import ATTRIBUTES, MEASURES, SCORE

PAYLOAD_FIELDS = {**ATTRIBUTES, **MEASURES, "genre_ids": "array<bigint>"}

# The source sometimes sends measures as quoted strings.
_CONVERTERS = {
    "string": json_values.as_text,
    "date": json_values.as_date,
    SCORE: lambda value: json_values.as_decimal(value, SCORE, allow_quoted=True),
    "int": lambda value: json_values.as_integer(value, "int", allow_quoted=True),
    "array<bigint>": json_values.as_id_set,
}


def parse_payloads(df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse `raw_payload` once and replace it with two columns per field.

    `<field>` holds the typed value, and `<field>_misfit` holds the JSON text if the value is invalid.
    Fields not in `PAYLOAD_FIELDS` are parsed as strings.
    """
    payload_expr = f"{json_values.parse_object('raw_payload', fields)} AS payload"
    return _cast_fields(df.selectExpr("* EXCEPT (raw_payload)", payload_expr), fields)


def parse_entries(df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse movie objects from the variant column `entry`, adding the same columns as `parse_payloads`."""
    struct_fields = ", ".join(
        f"{json_values.get_member('entry', field)} AS {field}" for field in fields
    )
    return _cast_fields(
        df.selectExpr("*", f"struct({struct_fields}) AS payload"), fields
    )


def explode_genre_ids(df: DataFrame) -> DataFrame:
    """Explode the parsed `genre_ids` array into one row per `genre_id`.

    With a plain `explode`, Spark adds an empty-array filter that evaluates the id conversion two more times.
    """
    return df.selectExpr("*", "explode_outer(genre_ids) AS genre_id").filter(
        "genre_id IS NOT NULL"
    )


def is_missing(field: str) -> str:
    """Check whether a parsed field is missing. Invalid values do not count as missing."""
    return f"({field} IS NULL AND {field}_misfit IS NULL)"


def format_invalid_fields(fields: Collection[str]) -> str:
    """Format invalid fields as `field=value` pairs, or return null if there are none."""
    pairs = ", ".join(f"concat('{field}=', {field}_misfit)" for field in fields)
    return f"nullif(concat_ws(', ', {pairs}), '')"


def _cast_fields(df: DataFrame, fields: Collection[str]) -> DataFrame:
    converters = {
        field: _CONVERTERS[PAYLOAD_FIELDS.get(field, "string")] for field in fields
    }
    cast_exprs = (
        f"{convert(f'payload.{field}')} AS {field}"
        for field, convert in converters.items()
    )
    return df.selectExpr("*", *cast_exprs).selectExpr(
        "* EXCEPT (payload)", *map(_invalid_value_expr, fields)
    )


def _invalid_value_expr(field: str) -> str:
    value = f"payload.{field}"
    is_present = json_values.is_present(value)
    if PAYLOAD_FIELDS.get(field) == "date":
        # The source represents an unknown date as an empty string.
        is_present += f" AND cast({value} AS string) <> ''"
    return f"if({field} IS NULL AND {is_present}, to_json({value}), NULL) AS {field}_misfit"
