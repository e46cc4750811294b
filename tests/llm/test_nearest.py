import numpy as np
from pyspark.sql import functions as F

from kindred.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[1000:1600] = vectors[50]  # a vector that many rows share
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = 0
    for query, rows in got:
        scores = np.round(unit @ unit[query], 9)
        scores[query] = -2
        wanted = np.lexsort((np.arange(3000), -scores))[:5]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(rows["vec_id"])
        assert np.allclose(rows["score"], scores[rows["vec_id"]], atol=1e-8)
        found += len(set(wanted) & set(rows["vec_id"]))
        if query == 50:
            assert rows["vec_id"].tolist() == [1000, 1001, 1002, 1003, 1004]
    assert len(got) == 60 and found >= 0.9 * 300


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, None, 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1),
            (5, [float("inf"), 1.0], 1), (6, [1.0], 1), (7, [2.0, 2.0], 1), (7, [2.0, 2.0], 1), (None, [1.0, 1.0], 1)]
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 7)] and abs(got[0].score - 0.5**0.5) < 1e-12
    assert nearest.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_a_repeated_row_hides_no_equal_vectors(spark):
    rows = [(1, [1.0, 2.0], 0)] * 9 + [(i, [1.0, 2.0], 0) for i in (2, 3, 4)] + [(9, [2.0, 1.0], 0)]
    got = nearest.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 9, k=3).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [1, 2, 3]


def test_queries_are_not_broadcast_with_their_lists(spark, capsys):
    rng = np.random.default_rng(2)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(300, 8)))], SCHEMA)
    nearest.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).explain()
    assert "SortMergeJoin [list" in capsys.readouterr().out


def test_the_sample_holds_the_lowest_hashes(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE", 200)
    rows = spark.range(2000).select(F.col("id").alias("vec_id"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    wanted = [r.vec_id for r in rows.orderBy(F.xxhash64("vec_id")).limit(200).collect()]
    assert nearest.sample_vectors(rows, 2000, 2)[:, 0].tolist() == wanted
