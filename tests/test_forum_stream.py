"""Streams over dump files that the tests write themselves."""

from __future__ import annotations

import glob
import os
import re
from datetime import datetime

from kindred.streaming import forum_stream as fs
from kindred.streaming import match_alerts


def write_captures(spark, folder, rows):
    """One dump file of (comment_id, community, day written, day captured) rows, all in January 2020."""
    full = [(i, "ann", "text", False, where, datetime(2020, 1, written, 12), datetime(2020, 1, captured), 1, "t3_x", "t3_x")
            for i, where, written, captured in rows]
    spark.createDataFrame(full, fs.FORUM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_later_captures_move_a_comments_count(spark, tmp_path):
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "table", "checkpoint"))
    # Made up: "a" moves to another community, "b" to another day, "c" arrives newest first.
    dumps = [[("a", "old", 1, 5), ("b", "old", 1, 5), ("c", "new", 3, 9), ("d", "old", 1, 5), ("d", "old", 1, 5)],
             [("a", "new", 1, 6), ("b", "old", 2, 6), ("c", "old", 3, 4)],
             [("a", "new", 1, 6), ("a", "old", 1, 2), ("d", "old", 1, 7)]]
    expected = [{("old", 1): 3, ("new", 3): 1}, {("old", 1): 1, ("old", 2): 1, ("new", 1): 1, ("new", 3): 1}]
    for turn, rows in enumerate(dumps):  # the stream is started anew for each file
        write_captures(spark, source, rows)
        fs.community_daily_counts(spark, source, table, checkpoint, compact_every=2)
        got = {(r.community, r.day.day): r.comments for r in fs.read_community_daily(spark, table).collect()}
        assert got == expected[min(turn, 1)]
    # An attempt that was cut off while writing, and a complete replay, change nothing.
    whole = fs.read_runs(spark, table, 1)
    whole.write.parquet(f"{table}/{fs.RUNS}/epoch=2-0")
    whole.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/{fs.RUNS}/epoch=2-00")
    got = {(r.community, r.day.day): r.comments for r in fs.read_community_daily(spark, table).collect()}
    assert got == expected[1]


def test_counted_comments_are_kept_in_a_table_read_by_key(spark, tmp_path):
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "table", "checkpoint"))
    write_captures(spark, source, [("a", "old", 1, 5), ("b", "old", 1, 5)])
    fs.community_daily_counts(spark, source, table, checkpoint)
    assert spark.read.parquet(*glob.glob(f"{table}/_counted/run-*")).count() == 2
    assert not os.path.exists(f"{checkpoint}/state")  # where a call per comment would keep its state


def test_counts_never_leave_their_author(spark):
    comments = spark.createDataFrame([("1", "ann", "lathe lathe", datetime(2020, 1, 1))], "comment_id string, author string, body string, created_utc timestamp")
    saved = spark.createDataFrame([("lathe", 1.0, 1.0)], "term string, idf double, target_weight double")
    found = match_alerts.first_matches(comments, saved, 0.3, 2)
    moves = re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", found._jdf.queryExecution().executedPlan().toString())
    assert moves == [("author", "2")]  # the texts alone, before they are counted


def test_later_captures_move_and_withdraw_alerts(spark, tmp_path):
    source, saved, work, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "saved", "work", "checkpoint"))
    spark.createDataFrame([("lathe", 1.0, 1.0), ("soup", 1.0, 0.0)], "term string, idf double, target_weight double").write.parquet(saved)
    # Made up: ann matches at "2" until an earlier comment comes late; bob's match is removed; cid never matches.
    dumps = [[("1", "ann", "soup soup soup", 1, 20), ("2", "ann", "lathe", 3, 20), ("3", "bob", "Lathe!", 1, 20), ("4", "cid", None, 1, 20)],
             [("5", "ann", "lathe lathe lathe", 2, 21), ("3", "[deleted]", "Lathe!", 1, 21), ("2", "ann", "old", 3, 19)],
             [("1", "ann", "lathe", 1, 22), ("3", "bob", "Lathe!", 1, 20)]]
    expected = [{"ann": ("2", 1 / 10 ** 0.5), "bob": ("3", 1.0)}, {"ann": ("5", 3 / 18 ** 0.5)}, {"ann": ("1", 1.0)}]
    for rows, want in zip(dumps, expected):  # the stream is started anew for each file
        full = [(i, who, body, False, "c", datetime(2020, 1, written), datetime(2020, 1, captured), 1, "t3_x", "t3_x")
                for i, who, body, written, captured in rows]
        spark.createDataFrame(full, fs.FORUM_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        match_alerts.match_alerts_stream(spark, source, saved, work, checkpoint, threshold=0.3, compact_every=2)
        got = {r.author: (r.comment_id, round(r.score, 9)) for r in match_alerts.read_match_alerts(spark, work).collect()}
        assert got == {who: (comment, round(score, 9)) for who, (comment, score) in want.items()}
