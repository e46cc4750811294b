"""Tables of keyed rows that grow by micro-batches and are looked up by key.

Each micro-batch is written as a run of its own, split into buckets by a hash of the key. A
longer run has more buckets, so that a bucket keeps its size however much the table holds, and
a lookup reads at most one bucket a key and run. Runs are merged as digits carry over when
counting: every ``merge_every`` runs of one length become a longer one, so both the number of runs to
read and the times a row is written again grow with the logarithm of the number of batches.

A run counts once it is complete, and older runs stay. A micro-batch that is run again after
a crash thus finds the table as it was before it, and of its attempts one is read. Nothing is
ever deleted.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAST_EPOCH = 2 ** 63 - 1
RUN_NAME = re.compile(r"run-(\d+)-(\d+)-(\d+)-\w+$")


class Run(NamedTuple):
    """One written folder: the epochs it covers and its number of buckets, a power of two."""

    first: int
    last: int
    buckets: int
    path: str


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end, in any store Spark writes to."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    files = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return [f.getPath().getParent().toString() for f in files or []]


@dataclass(frozen=True)
class KeyedLog:
    """A table under ``path`` with the columns of ``schema`` (DDL), read by the values of ``key``.

    ``row_key`` names the columns that tell rows apart; of rows equal in them, the one with the
    greatest ``version`` counts. ``merge_every`` under 2 merges nothing.
    """

    path: str
    schema: str
    key: str
    row_key: tuple[str, ...]
    version: str
    merge_every: int = 8
    bucket_rows: int = 1_000_000

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Add a micro-batch's rows, then merge the runs that are due."""
        spark, rows = rows.sparkSession, rows.persist()
        self._save(rows, rows.count(), epoch, epoch)
        rows.unpersist()
        span = 1
        while self.merge_every > 1 and (epoch + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        due = [run for run in self._runs(spark, epoch) if run.first > epoch - span]
        if len(due) > 1:
            merged = self._read(spark, due)
            self._save(self._newest(merged), merged.count(), epoch + 1 - span, epoch)

    def read(self, spark: SparkSession, upto: int = LAST_EPOCH) -> DataFrame:
        """All rows as of epoch ``upto``."""
        return self._newest(self._read(spark, self._runs(spark, upto)))

    def lookup(self, keys: DataFrame, upto: int = LAST_EPOCH) -> DataFrame:
        """The rows of the given keys as of epoch ``upto``, read from the buckets that can hold them.

        ``keys`` has the key column. Only bucket numbers, at most as many as there are buckets,
        pass through the driver.
        """
        spark = keys.sparkSession
        runs = self._runs(spark, upto)
        most = max((run.buckets for run in runs), default=1)
        wanted = [r[0] for r in keys.select(self._bucket(most)).distinct().collect()] if most > 1 else [0]
        return self._newest(self._read(spark, runs, wanted).join(keys.select(self.key), self.key, "left_semi"))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _save(self, rows: DataFrame, n_rows: int, first: int, last: int) -> None:
        buckets = 1 << (max(n_rows - 1, 0) // self.bucket_rows).bit_length()
        # Rebalancing writes few files a bucket, yet splits the bucket of a very frequent key.
        (rows.withColumn("bucket", self._bucket(buckets)).hint("rebalance", F.col("bucket"))
         .write.mode("errorifexists").partitionBy("bucket")
         .parquet(f"{self.path}/run-{first}-{last}-{buckets}-{uuid.uuid4().hex}"))

    def _runs(self, spark: SparkSession, upto: int) -> list[Run]:
        """The fewest complete runs that cover all epochs up to ``upto``."""
        names = [(RUN_NAME.search(path), path) for path in complete_folders(spark, f"{self.path}/run-*")]
        known = [Run(*map(int, name.groups()), path) for name, path in names if name]
        chosen = []
        while ended := [run for run in known if run.last <= upto]:
            chosen.append(min(ended, key=lambda run: (-run.last, run)))
            upto = chosen[-1].first - 1
        return chosen

    def _read(self, spark: SparkSession, runs: list[Run], wanted: list[int] | None = None) -> DataFrame:
        """The rows of ``runs``, of the ``wanted`` buckets alone if these are given."""
        parts = [spark.createDataFrame([], self.schema)]
        for run in runs:
            rows = spark.read.schema(f"{self.schema}, bucket int").parquet(run.path)
            if wanted is not None and run.buckets > 1:
                rows = rows.where(F.col("bucket").isin(sorted({b % run.buckets for b in wanted})))
            parts.append(rows.drop("bucket"))
        return reduce(DataFrame.unionByName, parts[1:] or parts)

    def _newest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.row_key]
        latest = F.max_by(F.struct(*rest), self.version).alias("_row")
        return rows.groupBy(*self.row_key).agg(latest).select(*self.row_key, "_row.*")
