"""DataFrame builders and brute-force reference implementations for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "row input output count size position lines dropped words votes kind start end value item bin offset "
    "part events vote ids set_id root number spans lane _salt"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame, adding any `CLASHING_NAMES` columns the schema lacks to expose name collisions."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
    return df.coalesce(2).withColumns(
        {name: F.lit("x") for name in CLASHING_NAMES if name not in fields.names}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{mark}at{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(
    text: str | None, width: int, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> set[tuple[str, ...]]:
    words = re.findall(word_pattern, ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def run_sql(sql: str, folder: str) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return row_multiset(connection.execute(sql).fetchall())


def optimized_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
