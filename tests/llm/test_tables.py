from __future__ import annotations

from pyspark.sql import functions as F

from reeltide.llm import tables
from reeltide.llm.tables import join_lookup
from tests.llm.support import row_multiset, optimized_plan


def test_salts_hot_key_when_lookup_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 10)
    skewed_df = spark.range(12_000).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 100)")
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS name")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], "left")
    assert "_salt" in optimized_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )
