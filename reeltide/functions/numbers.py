"""Numeric expressions for exact means, safe correlation, quantile boundaries and array literals."""

from __future__ import annotations

import json
from collections.abc import Iterable


def rounded_ratio(total: str, count: str, places: int = 2) -> str:
    """Divide a decimal total by a count, rounding half away from zero. Return null if the count is 0.

    `avg` and `/` round to a fixed scale first, which can cause double rounding errors in large groups.
    Truncating the exact quotient to one extra decimal place avoids this.
    """
    scale_factor = 10 ** (places + 1)
    truncated = (
        f"cast(({total} * {scale_factor}) DIV nullif({count}, 0) AS decimal(19,0))"
    )
    return f"round({truncated} / {scale_factor}, {places})"


def rounded_mean(value: str, places: int = 2, weight: str | None = None) -> str:
    """Aggregate: compute the exact mean of non-null decimals, optionally weighted, and round it."""
    if weight:
        return rounded_ratio(
            f"sum({value} * {weight})", f"sum(nvl2({value}, {weight}, 0))", places
        )
    return rounded_ratio(f"sum({value})", f"count({value})", places)


def varies(value: str) -> str:
    """Aggregate: check for at least two distinct values, avoiding the floating-point error of a variance."""
    return f"coalesce(min({value}) < max({value}), false)"


def correlation(x: str, y: str) -> str:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    return (
        f"if({varies(x)} AND {varies(y)},"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def approx_quantile_boundaries(value: str, num_buckets: int) -> str:
    """Aggregate: estimate the ascending boundaries that split non-null values into equal-frequency buckets."""
    probabilities = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets + 1))
    return f"slice(percentile_approx({value}, array({probabilities}), {max(10 * num_buckets, 100)}), 1, {num_buckets - 1})"


def literal_array(values: Iterable, element_type: str) -> str:
    """Build an array of numbers, dates or timestamps that folds to one literal in the plan, regardless of length."""
    values_json = json.dumps([str(value) for value in values])
    return f"cast(from_json('{values_json}', 'array<string>') AS array<{element_type}>)"
