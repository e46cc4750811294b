"""The archive tables, stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QA_TABLES = ("qa_users", "qa_posts", "qa_comments")
FORUM_TABLES = ("forum_comments",)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<base_dir>/<name>.parquet``.

    Parquet keeps its schema, and Catalyst prunes columns and pushes filters into the scan,
    so callers simply select what they need.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_qa(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three Q&A dump tables: users, posts, comments."""
    users, posts, comments = (read_table(spark, base_dir, n) for n in QA_TABLES)
    return users, posts, comments
