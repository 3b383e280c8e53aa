"""Exact ranks, ntiles and running aggregates over groups too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows
into slices at approximate quantiles, runs the window within each slice, and combines the result with
one-row summaries of the preceding slices. A value that is too frequent for one slice is further
partitioned by the tie-break column. The boundaries only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.numbers import approx_quantile_boundaries, literal_array
from reeltide.session import get_shuffle_partitions

SLICES_PER_TASK = 4
MAX_SLICES = 4096
# Approximate number of rows sampled per slice to estimate the boundaries, regardless of input size.
SAMPLE_PER_SLICE = 200

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME_BOUNDS = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RangePartitionedOrder:
    """A sort order by `value`, with nulls as the largest value, and then by `tie_break` ascending.

    The `tie_break` and `within` columns must not be null. Every method scans its input twice, so
    checkpoint inputs that are expensive to compute.
    """

    value: str
    tie_break: str
    within: tuple[str, ...]
    descending: bool
    value_cuts: str
    tie_break_cuts: str
    cut_count: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        value: str,
        tie_break: str,
        *,
        within: Sequence[str] = (),
        descending: bool = False,
        slices: int | None = None,
        row_count: int | None = None,
    ) -> RangePartitionedOrder:
        """Estimate slice boundaries from the data to sort, or from a cheaper, similarly distributed DataFrame.

        Pass `row_count`, if known, to avoid an extra scan.
        """
        slices = slices or min(
            SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        fraction = min(
            1.0,
            SAMPLE_PER_SLICE
            * slices
            / max(df.count() if row_count is None else row_count, 1),
        )
        columns = (value, tie_break)
        quantile_exprs = [
            f"cast({approx_quantile_boundaries(column, slices)} AS array<string>)"
            for column in columns
        ]
        quantiles = df.sample(fraction, seed=1).selectExpr(quantile_exprs).first()
        dtypes = dict(df.dtypes)
        value_boundaries, tie_break_boundaries = (
            literal_array(boundaries or [], dtypes[column])
            for column, boundaries in zip(columns, quantiles)
        )
        return cls(
            value,
            tie_break,
            tuple(within),
            descending,
            value_boundaries,
            tie_break_boundaries,
            slices - 1,
        )

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based rank by value. Ties share a rank and leave a gap."""
        return self._across_slices(
            df,
            output_col,
            inside=f"rank() OVER ({self._in_slice(self._by_value)})",
            summary="count(*)",
            carried=[
                f"sum(_summary) OVER ({self._group} ORDER BY _band RANGE {_PRECEDING_FRAME_BOUNDS}) AS _before"
            ],
            result="coalesce(_before, 0) + _inside",
        )

    def running_total(
        self, df: DataFrame, output_col: str, amount_expr: str = "1"
    ) -> DataFrame:
        """Add the sum of `amount_expr` up to and including each row. The default gives the row number."""
        return self._running(
            df,
            output_col,
            f"sum({amount_expr})",
            "sum",
            "coalesce(_before, 0) + _inside",
        )

    def running_max(self, df: DataFrame, output_col: str, input_col: str) -> DataFrame:
        """Add the maximum of `input_col` up to and including each row."""
        return self._running(
            df, output_col, f"max({input_col})", "max", "greatest(_before, _inside)"
        )

    def ntile(self, df: DataFrame, output_col: str, num_tiles: int) -> DataFrame:
        """Add each row's 1-based ntile. If the rows do not divide evenly, the first tiles get one extra row."""
        index = "(coalesce(_before, 0) + _inside - 1)"
        tile_size = f"(_overall DIV {num_tiles})"
        remainder = f"(_overall % {num_tiles})"
        tile_expr = (
            f"1 + if({index} < {remainder} * ({tile_size} + 1),"
            f" {index} DIV ({tile_size} + 1), ({index} - {remainder}) DIV {tile_size})"
        )
        return self._running(df, output_col, "count(*)", "sum", tile_expr)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice key columns `_band` and `_part`, which increase with the sort order."""
        search_specs = {
            "_value_cuts": (self.value, self.value_cuts),
            "_tie_break_cuts": (self.tie_break, self.tie_break_cuts),
        }
        # Count the boundaries at or below each column's value by binary search. Spark compiles a
        # projection per step, whereas a lambda over the array would be interpreted.
        df = df.selectExpr("*", *(f"0 AS {count_col}" for count_col in search_specs))
        for bit in reversed(range(self.cut_count.bit_length())):
            step = 1 << bit
            df = df.selectExpr(
                f"* EXCEPT ({', '.join(search_specs)})",
                *(
                    f"{count_col} + if(get({boundaries}, {count_col} + {step - 1}) <= {column}, {step}, 0) AS {count_col}"
                    for count_col, (column, boundaries) in search_specs.items()
                ),
            )
        # A value equal to two or more boundaries gets its own `_band`, as does null.
        is_frequent = (
            f"coalesce(get({self.value_cuts}, _value_cuts - 2) = {self.value}, false)"
        )
        band_expr = f"nvl2({self.value}, 2 * _value_cuts - int({is_frequent}), {2 * self.cut_count + 1})"
        return df.selectExpr(
            f"* EXCEPT ({', '.join(search_specs)})",
            f"{'-' if self.descending else ''}{band_expr} AS _band",
            f"if({self.value} IS NULL OR {is_frequent}, _tie_break_cuts, 0) AS _part",
        )

    @property
    def _slice_key(self) -> list[str]:
        return [*self.within, "_band", "_part"]

    @property
    def _group(self) -> str:
        return f"PARTITION BY {', '.join(self.within)}" if self.within else ""

    @property
    def _by_value(self) -> str:
        return f"{self.value} {'DESC NULLS FIRST' if self.descending else 'ASC NULLS LAST'}"

    def _in_slice(self, *order_by: str) -> str:
        return (
            f"PARTITION BY {', '.join(self._slice_key)} ORDER BY {', '.join(order_by)}"
        )

    def _running(
        self, df: DataFrame, output_col: str, summary: str, merge_func: str, result: str
    ) -> DataFrame:
        slice_order = f"{self._group} ORDER BY _band, _part"
        return self._across_slices(
            df,
            output_col,
            inside=f"{summary} OVER ({self._in_slice(self._by_value, self.tie_break)} {_CUMULATIVE_FRAME})",
            summary=summary,
            carried=[
                f"{merge_func}(_summary) OVER ({slice_order} ROWS {_PRECEDING_FRAME_BOUNDS}) AS _before",
                f"{merge_func}(_summary) OVER ({self._group}) AS _overall",
            ],
            result=result,
        )

    def _across_slices(
        self,
        df: DataFrame,
        output_col: str,
        *,
        inside: str,
        summary: str,
        carried: list[str],
        result: str,
    ) -> DataFrame:
        sliced_df = self.sliced(df)
        # A group has one summary row per slice regardless of its size, so the `carried` windows can safely span it.
        summaries_df = sliced_df.groupBy(self._slice_key).agg(
            F.expr(f"{summary} AS _summary")
        )
        # The join keys match the window's partition keys, so the rows are not shuffled again.
        return (
            sliced_df.selectExpr("*", f"{inside} AS _inside")
            .join(summaries_df.selectExpr(*self._slice_key, *carried), self._slice_key)
            .selectExpr(*df.columns, f"{result} AS {output_col}")
        )
