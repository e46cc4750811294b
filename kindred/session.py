"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions and turns joins into broadcasts when runtime sizes allow.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Bytes of rows that Python tasks receive at once. Spark's own limit counts rows only, and ten
# thousand long texts in every worker are more than their results need.
ARROW_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
               "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def send_small_batches(spark: SparkSession) -> None:
    """Bound what Python tasks of this session receive at once, for jobs over long texts."""
    for key, value in ARROW_BATCH.items():
        spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kindred",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset on a local master (tests and
    single-machine runs) a fresh folder is made and registered; on a cluster an unset
    setting is an error, because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="kindred-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder: ``<shared>/kindred/<job>/<run>``.

    Jobs write into fresh folders and never overwrite or delete, so a path that came from a
    setting is never removed.
    """
    base = shared_dir(spark)
    return f"{base}/kindred/{job}/{uuid.uuid4().hex}"
