"""Tables looked up by key: same rows as a plain table, and only the buckets asked for are read."""

from __future__ import annotations

import glob
import os
import random

from kindred.streaming.keyed_log import KeyedLog

SCHEMA = "id string, version int, value string"


def open_log(path, **options):
    return KeyedLog(str(path), SCHEMA, "id", ("id",), "version", **options)


def test_reads_as_of_every_epoch_while_runs_merge(spark, tmp_path):
    log, table, states, rng = open_log(tmp_path, merge_every=2, bucket_rows=4), {}, [], random.Random(5)
    for epoch in range(9):
        ids = rng.sample(range(40), 10 if epoch != 3 else 0)  # one batch is empty
        rows = [(f"k{i}", rng.randrange(10 ** 6), f"{epoch}") for i in ids]
        log.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), epoch)
        for row in rows:
            table[row[0]] = max(table.get(row[0], row), row, key=lambda r: r[1])
        states.append(dict(table))
    assert [(run.first, run.last) for run in log._runs(spark, 8)] == [(8, 8), (0, 7)]
    for epoch in (0, 2, 6, 8):
        assert {r.id: tuple(r) for r in log.read(spark, epoch).collect()} == states[epoch]
    keys = spark.createDataFrame([("k1",), ("k7",), ("k7",), ("absent",), (None,)], "id string")
    assert {r.id: tuple(r) for r in log.lookup(keys, 6).collect()} == {k: v for k, v in states[6].items() if k in ("k1", "k7")}


def test_lookup_leaves_other_buckets_unread(spark, tmp_path):
    log = open_log(tmp_path, bucket_rows=10)
    log.write(spark.range(1000).selectExpr("cast(id as string) id", "1 version", "'x' value"), 0)
    keys = spark.createDataFrame([("17",)], "id string")
    bucket = keys.select(log._bucket(128)).first()[0]
    folders = glob.glob(f"{tmp_path}/run-*/bucket=*")
    assert len(folders) > 100
    for folder in folders:
        if not folder.endswith(f"bucket={bucket}"):
            for file in glob.glob(f"{folder}/*.parquet"):  # reading any of these would fail
                with open(file, "wb") as out:
                    out.write(b"not a table")
                os.remove(os.path.join(folder, f".{os.path.basename(file)}.crc"))
    assert [tuple(r) for r in log.lookup(keys).collect()] == [("17", 1, "x")]


def test_cut_off_and_repeated_attempts_do_not_count(spark, tmp_path):
    log = open_log(tmp_path, merge_every=2)
    row = lambda version: spark.createDataFrame([("a", version, "x")], SCHEMA)
    assert log.read(spark).count() == 0 and log.lookup(row(1)).count() == 0
    log.write(row(1), 0)
    row(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/run-1-1-1-0")
    log.write(row(2), 1)
    log.write(row(2), 1)  # run again after its runs were merged
    assert [r.version for r in log.read(spark).collect()] == [2]
    assert [r.version for r in log.lookup(row(0), 0).collect()] == [1]
