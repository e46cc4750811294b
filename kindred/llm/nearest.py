"""Approximate nearest neighbours: inverted lists scanned by adaptive dimension sampling.

Vectors are dealt to lists around centroids. A query scans the lists nearest to it. Within a
list, vectors are rotated at random and compared a block of dimensions at a time: the distance
over the first dimensions estimates the whole one, and a hypothesis test drops candidates that
are almost surely farther than the best ones found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.ranking import top_k_per_group
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

SAMPLE = 20_000        # vectors that the centroids are fitted on, at most
MOST_LISTS = 4096
PROBES = 0.5           # share of the lists that a query scans; vectors that form clusters need far fewer
LEAST_PROBES = 32      # but no fewer lists than these, if there are as many
BLOCK, QUERIES = 2048, 256  # about as many vectors, and queries, meet in one comparison
COLUMNS = 16           # dimensions compared between two tests
CAUTION = 2.1          # how far an estimate must exceed the limit, in units of 1 / sqrt(dimensions)
AT_ONCE = 1024         # vectors compared with all centroids at once


def closest(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` centroids nearest to each unit vector, nearest first.

    Only ``AT_ONCE`` rows of the table of products exist at a time.
    """
    found = []
    for start in range(0, len(vectors), AT_ONCE):
        far = -(vectors[start:start + AT_ONCE] @ centroids.T)
        found.append(far.argmin(1)[:, None] if count == 1 else np.argsort(far, axis=1, kind="stable")[:, :count])
    return np.concatenate(found).astype(np.int32)


def fit_centroids(vectors: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors by k-means on directions."""
    rng = np.random.default_rng(7)
    centroids = vectors[rng.choice(len(vectors), lists, replace=False)]
    for _ in range(rounds):
        nearest = closest(vectors, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors(clean: DataFrame, ids: int, size: int) -> np.ndarray:
    """The vectors of the ``SAMPLE`` rows whose ids hash lowest; ``clean`` has about ``ids`` different ids.

    Rows that hash too high for the sample are dropped where they are read. Sorting them all would
    hand on ``SAMPLE`` rows of every partition. Numbers reach this process packed, not one by one.
    """
    hashed = F.xxhash64("vec_id")
    share = 1.5 * SAMPLE / ids
    low = clean.where(hashed < int(-2**63 + share * 2**64)) if share < 1 else clean
    packed = low.orderBy(hashed).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    return packed.flatten().to_numpy().reshape(-1, size)


def scan(query: np.ndarray, turned_query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, columns: list[np.ndarray],
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` of a block for one query: ids and cosines on the original vectors.

    ``columns`` holds the rotated unit vectors, cut into blocks of dimensions.
    """
    size, alive = len(turned_query), np.arange(len(ids))
    parts = np.split(turned_query, np.cumsum([c.shape[1] for c in columns])[:-1])
    first = sum(((c[:8 * k] - q) ** 2).sum(1) for c, q in zip(columns, parts))
    limit = np.sort(first)[k - 1] if len(first) >= k else np.inf
    partial, seen = np.zeros(len(ids)), 0
    for column, part in zip(columns, parts):
        partial = partial + ((column[alive] - part) ** 2).sum(1)
        seen += len(part)
        slack = (1 + CAUTION / math.sqrt(seen)) ** 2 if seen < size else 1.0
        stay = partial * (size / seen) <= limit * slack + 1e-9  # equal vectors stay together
        alive, partial = alive[stay], partial[stay]
    chosen = vectors[alive]
    scores = (chosen * query).sum(1) / (np.sqrt((chosen**2).sum(1)) * math.sqrt((query**2).sum()))
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def _compare(k: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = None
        for batch in batches:
            for ids, vectors, query_ids, queries in zip(batch["ids"], batch["vectors"], batch["query_ids"], batch["queries"]):
                rows, wanted = np.stack(vectors).astype(float), np.stack(queries).astype(float)
                turn = rotation(rows.shape[1]) if turn is None else turn
                turned, ids = unit(rows) @ turn, np.asarray(ids)
                columns = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
                found = [scan(q, t, ids, rows, columns, k) for q, t in zip(wanted, unit(wanted) @ turn)]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(f[0]) for f in found]),
                                    "vec_id": np.concatenate([f[0] for f in found]),
                                    "score": np.concatenate([f[1] for f in found])})
    return compare


def _in_blocks(rows: DataFrame, size: int, id_name: str, vector_name: str) -> DataFrame:
    """Gather (list, id, vector) rows into blocks of about ``size`` rows of one list each."""
    counts = rows.groupBy("list").agg(F.ceil(F.count("*") / size).alias("_blocks"))  # a row for each list
    dealt = rows.join(F.broadcast(counts), "list").withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")))
    return (dealt.groupBy("list", "_block").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("_rows"))
            .select("list", F.col("_rows.id").alias(id_name), F.col("_rows.vector").alias(vector_name)))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, probes: float = PROBES) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id. A query is no
    neighbour of itself. Ranks count from 1, ties go to the smaller vec_id. Vectors that are
    null, zero, or hold a null or non-finite component take no part, nor do those with another
    number of dimensions than most; rows that repeat a vec_id with the same vector count once.
    Without any valid vector the result is empty. Other columns are left out.

    Centroids are fitted on a bounded sample, but every row is in the index, and every query
    scans its lists whole. There are about as many lists as the root of the row count, up to
    ``MOST_LISTS``. Equal vectors are one entry with their k + 1 smallest ids, and equal queries
    are searched once, so a vector that very many rows share makes no large list. Lists and
    the queries of a list are split into blocks, and only blocks meet in a join.
    """
    spark, out = vectors.sparkSession, new_output_dir(vectors.sparkSession, "nearest")
    double = F.col("embedding").cast("array<double>")
    usable = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(double, lambda x: x != 0)
    clean = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select("vec_id", double.alias("vector"))
    most = (clean.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("count"), F.approx_count_distinct("vec_id").alias("ids"))
            .orderBy(F.desc("count"), "n").first())
    schema = "query_id long, rank int, vec_id long, score double"
    if most is None:
        return spark.createDataFrame([], schema)
    clean = clean.where(F.size("vector") == most["n"])
    lists = max(1, min(MOST_LISTS, round(math.sqrt(most["count"]))))
    sample = unit(sample_vectors(clean, most["ids"], most["n"]))
    centroids = fit_centroids(sample, min(lists, len(sample)))

    @F.pandas_udf("array<int>")
    def nearest_lists(batch: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(list(closest(unit(np.stack(batch)), centroids, min(int(n.iloc[0]), len(centroids)))))

    entries = top_k_per_group(clean.distinct(), ["vector"], ["vec_id"], k + 1, rank_col="_n").drop("_n")
    index = store(entries.select(F.col("vec_id").alias("id"), "vector", nearest_lists("vector", F.lit(1))[0].alias("list")),
                  f"{out}/index")
    asked = store(clean.where(is_query).groupBy("vector").agg(F.min("vec_id").alias("id")), f"{out}/queries")
    probed = asked.select("id", "vector", F.explode(nearest_lists("vector", F.lit(max(LEAST_PROBES, math.ceil(probes * len(centroids)))))).alias("list"))
    # Every query is there once for each list it scans, which Spark's size estimate doesn't count: without the hint
    # it would broadcast them.
    met = (_in_blocks(index, BLOCK, "ids", "vectors").join(_in_blocks(probed, QUERIES, "query_ids", "queries").hint("merge"), "list")
           .select("ids", "vectors", "query_ids", "queries"))
    found = met.mapInPandas(_compare(k + 1), "query_id long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = top_k_per_group(found, ["query_id"], order, k + 1, rank_col="_n").drop("_n").withColumnRenamed("query_id", "id")
    same = clean.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").distinct().join(asked, "vector").drop("vector")
    others = same.join(best, "id").where("query_id != vec_id").select("query_id", "vec_id", "score")
    return top_k_per_group(others, ["query_id"], order, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
