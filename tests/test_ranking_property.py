"""Distributed numbering equals a plain window numbering, on generated rows with ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kindred.operators.ranking import rank_by, top_k


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=4), st.text(max_size=3)), min_size=0, max_size=60,
                unique_by=lambda r: r[1]),
       st.integers(min_value=1, max_value=7))
def test_rank_by_equals_window_numbering(spark, rows, partitions):
    df = spark.createDataFrame(rows, "score int, name string").repartition(partitions)
    order = [F.desc("score"), F.asc("name")]
    got = sorted((r.name, r.rank) for r in rank_by(df, order).collect())
    want = sorted((r.name, r.rank) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect())
    assert got == want
    best = sorted((r.name, r.rank) for r in top_k(df, order, 3).collect())
    assert best == sorted(w for w in want if w[1] <= 3)
