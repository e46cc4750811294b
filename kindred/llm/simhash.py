"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.components import connected_components
from kindred.session import new_output_dir
from kindred.sources.sinks import store
from kindred.sources.tables import read_table

SEED = 42


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number; 0 for a text without words.

    A-Z count as a-z. A bit is set if it is set in over half of the XXH64 hashes of the text's
    shingles, repeats included; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()  # for bytes: the ASCII letters and the ASCII white space
    if not words:
        return 0
    n = min(shingle, len(words))
    shingles = zip(*(words[i:] for i in range(n)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle: int) -> Column:
    """SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = [0 if t is None else text_fingerprint(t, shingle) for t in texts]
            yield pd.Series(np.array(prints, np.uint64).view(np.int64))

    return hashes.asNondeterministic()(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any two fingerprints within ``radius``, one covers no differing bit.

    Each of the 64 positions gets a non-zero vector of ``radius`` + 1 bits. The mask of a vector
    v holds the positions whose vector has odd parity with v. The vectors of ``radius``
    positions never span the whole space, so some v is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(64) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that join every two distinct fingerprints within ``radius`` (at most 2) bits.

    ``prints`` has one column, ``print``, of distinct values. Fingerprints that agree under one
    of the covering masks meet in a table's bucket. Buckets are only counted, never collected:
    those with one member drop out, and those with two whose members differ in too many bits.
    Members of the rest are joined exactly and without listing pairs: two fingerprints lie
    within 2 bits just when both lie within 1 bit of some third value, so each member is filed
    under the 65 values around it, and all members filed under a value (65 at most) are linked
    to the smallest. For a radius of 1, the values are the fingerprint with one bit left out.
    """
    if not 0 <= radius <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    if radius == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where(F.lit(False))
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(covering_masks(radius))])
    filed = prints.select("print", F.explode(keys).alias("_k")).select("print", "_k.*")
    spread = F.bit_count(F.bit_or("print").bitwiseXOR(F.bit_and("print")))
    buckets = (filed.groupBy("table", "key").agg(F.count("*").alias("_n"), spread.alias("_spread"))
               .where((F.col("_n") > 2) | ((F.col("_n") == 2) & (F.col("_spread") <= radius))).select("table", "key"))
    members = filed.join(buckets, ["table", "key"], "left_semi").select("print").distinct()
    flip = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    positions = F.sequence(F.lit(0), F.lit(63))
    if radius == 2:
        around = F.concat(F.array("print"), F.transform(positions, lambda i: F.col("print").bitwiseXOR(flip(i))))
    else:
        around = F.transform(positions, lambda i: F.struct(i.alias("bit"), F.col("print").bitwiseOR(flip(i)).alias("value")))
    groups = (members.select("print", F.explode(around).alias("_v")).groupBy("_v")
              .agg(F.collect_set("print").alias("_set")).where(F.size("_set") > 1))
    return groups.select(F.array_min("_set").alias("a"), F.explode("_set").alias("b")).where("a < b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints link up: (doc_id, fingerprint, component_id).

    ``fingerprint`` is a signed long; ``component_id`` is the smallest doc_id of the group,
    the document itself for one without near-duplicates. Null texts, empty texts and texts of
    white space share the fingerprint zero and are linked like any other. Repeated rows each
    get a row; a null doc_id gets one too, and a group of only such rows has a null
    component_id. An empty table gives none. Other columns are left out.

    Equal fingerprints are merged before any search, so a group of exact copies of any size is
    one row there.
    """
    out = new_output_dir(docs.sparkSession, "simhash")
    printed = store(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), f"{out}/prints")
    distinct = store(printed.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("_first")), f"{out}/distinct")
    linked = connected_components(near_links(distinct.select("print"), radius))
    rooted = (distinct.join(linked.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "_first", F.coalesce("root", "print").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(groups, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
