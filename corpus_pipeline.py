"""From raw documents to packed training sequences, one written table after another.

Every stage is a function of (spark, docs, tables_dir) that returns a DataFrame; all but the last
return the columns of ``docs``. Each stage's result is written to the shared folder and read
back as the next one's input, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import language, mixing, packing, pseudonyms, simhash
from kindred.session import new_output_dir, send_small_batches
from kindred.sources.sinks import store
from kindred.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter.

    Where no row has a language to learn from, all texts with a letter stay too.
    """
    send_small_batches(spark)
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select(F.struct(*docs.columns).alias("row")), model, "row.text")
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, that with the smallest id.

    Rows without an id come last, and among rows with the same id a hash of all columns decides.
    Of rows that are alike in every column, one stays.
    """
    send_small_batches(spark)
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("hash")))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("_n"), F.min("component_id").alias("_first"))
    surplus = store(rows.select("_key", (F.col("_key") == F.col("_first")).alias("_first"), "_n").where("_n > 1 or not _first"),
                    new_output_dir(spark, "surplus"))
    single = keyed.join(surplus, "_key", "left_anti")
    repeated = keyed.join(surplus.where("_first"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by pseudonyms."""
    send_small_batches(spark)
    return pseudonyms.pseudonymise(docs, pseudonyms.key_of(spark)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share, in training order."""
    return mixing.training_order(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    send_small_batches(spark)
    return packing.pack_documents(docs)[1]


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    out = new_output_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"{out}/{name}")
    return docs
