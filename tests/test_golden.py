"""Hand-sized inputs with answers worked out by hand, and the text rules one by one."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kindred.functions import text as T
from kindred.plans import forum, qa
from kindred.session import new_output_dir

T0 = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def tiny_tables(spark):
    """Two made-up Q&A sites and a made-up target, written as tables."""
    folder = new_output_dir(spark, "test_tiny_tables")
    alpha = "allsites/alpha.example.com.7zFOLDER/{}.xml"
    beta = "allsites/beta.example.com.7zFOLDER/{}.xml"
    meta = "allsites/alpha.meta.example.com.7zFOLDER/{}.xml"
    users = [
        (1, alpha.format("Users"), "ash", "<p>I restore oak furniture</p>"),
        (2, alpha.format("Users"), "birch", None),
        (3, alpha.format("Users"), "cedar", ""),
        (4, alpha.format("Users"), "dogwood", "it is ok"),
        (None, alpha.format("Users"), "no-id", "ignored"),
        (1, beta.format("Users"), "elm", "espresso grinder"),
        (2, beta.format("Users"), "ash", None),
        (3, beta.format("Users"), "fir", None),
        (1, meta.format("Users"), "ash", "meta sites never count"),
    ]
    posts = [
        (10, alpha.format("Posts"), 1, "<oak><hand-tools>", "<p>Sanding &amp; oiling oak</p>"),
        (11, alpha.format("Posts"), 2, None, "<p>Sharpen the chisel</p>\n"),
        (12, alpha.format("Posts"), None, None, "<p>ownerless varnish</p>"),
        (10, beta.format("Posts"), 1, "<espresso>", "<p>Café roast</p>"),
        (11, beta.format("Posts"), 3, None, "<p>oak barrel roast</p>"),
        (13, meta.format("Posts"), 1, None, "<p>oak oak oak</p>"),
    ]
    comments = [
        (20, alpha.format("Comments"), 2, "chisel angle matters"),
        (21, alpha.format("Comments"), 99, "stranger glue"),
        (20, beta.format("Comments"), 2, "furniture stain from espresso"),
    ]
    spark.createDataFrame(users, "user_id bigint, source_file string, display_name string, about_me string") \
        .withColumn("reputation", F.lit(1).cast("long")).withColumn("creation_date", F.lit(T0)) \
        .withColumn("account_id", F.col("user_id")).write.parquet(f"{folder}/qa_users.parquet")
    spark.createDataFrame(posts, "post_id bigint, source_file string, owner_user_id bigint, tags string, body string") \
        .withColumn("post_type_id", F.lit(1)).withColumn("score", F.lit(0)) \
        .write.parquet(f"{folder}/qa_posts.parquet")
    spark.createDataFrame(comments, "comment_id bigint, source_file string, user_id bigint, text string") \
        .withColumn("post_id", F.lit(10).cast("long")).write.parquet(f"{folder}/qa_comments.parquet")
    spark.createDataFrame([(1, 1, "How do I restore oak furniture"), (1, 2, "Which chisel for oak?")],
                          "target_id bigint, line_no int, text string").write.parquet(f"{folder}/target_lines.parquet")
    comments_rows = [
        ("c1", "ash", "oak chisel", False, 1), ("c2", "ash", "oak stain", True, 2),
        ("c3", "elm", "espresso roast", False, 3), ("c4", "[deleted]", "[removed]", False, 4),
        ("c5", "blank", "", None, 5), ("c6", "blank", "", None, 6), ("c7", "silent", None, None, 7),
    ]
    (spark.createDataFrame(comments_rows, "comment_id string, author string, body string, score_hidden boolean, m int")
     .withColumn("community", F.lit("woodworking"))
     .withColumn("created_utc", F.timestamp_seconds(F.col("m") * 60))
     .withColumn("retrieved_on", F.timestamp_seconds(F.col("m") * 60 + 86400))
     .withColumn("score", F.lit(1).cast("long")).withColumn("parent_id", F.lit("t3_x"))
     .withColumn("link_id", F.lit("t3_x")).drop("m").write.parquet(f"{folder}/forum_comments.parquet"))
    return folder


def test_hand_worked_ranking(spark, tiny_tables):
    got = {r.username: (r.score, r.rank) for r in qa.qa_author_match(spark, tiny_tables).collect()}
    assert set(got) == {"ash", "birch", "fir", "elm"}
    assert abs(got["ash"][0] - 0.519696) < 1e-6 and got["ash"][1] == 1
    assert abs(got["birch"][0] - 0.281721) < 1e-6 and got["birch"][1] == 2
    assert abs(got["fir"][0] - 0.166777) < 1e-6 and got["fir"][1] == 3
    assert got["elm"][0] == 0 and got["elm"][1] == 4
    idf = {r.doc_freq: r.idf for r in qa.qa_idf(spark, tiny_tables).collect()}
    assert abs(idf[1] - 1.098612) < 1e-6 and abs(idf[2] - 0.693147) < 1e-6 and abs(idf[3] - 0.405465) < 1e-6
    assert qa.qa_vocabulary(spark, tiny_tables).count() == 17


def test_hand_worked_tokens(spark, tiny_tables):
    tokens = {r.username: r.tokens for r in qa.qa_tokens(spark, tiny_tables).collect()}
    assert tokens["ash"] == ["restore", "oak", "furniture", "oak", "hand", "tools", "sanding", "oiling", "oak",
                             "furniture", "stain", "espresso"]
    assert tokens["elm"] == ["espresso", "grinder", "espresso", "caf", "roast"]
    assert "dogwood" not in tokens and "cedar" not in tokens and "no-id" not in tokens


def test_site_attribution_and_report(spark, tiny_tables):
    sites = {r.username: r.site for r in qa.site_attribution(spark, tiny_tables).collect()}
    assert sites == {"ash": "alpha", "birch": "alpha", "dogwood": "alpha", "elm": "beta", "fir": "beta"}


def test_forum_documents_by_hand(spark, tiny_tables):
    docs = {r.author: (r.text, r.n_comments) for r in forum.forum_author_documents(spark, tiny_tables).collect()}
    assert docs["ash"] == ("oak chisel. oak stain", 2)
    assert docs["blank"] == (". ", 2)
    assert "silent" not in docs and "[deleted]" not in docs


def test_text_rules():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    # Made up for the test: markup, entities and words that exercise each rule.
    rows = [("<p>Caf&eacute; &amp;lt;b&amp;gt; don't</p><script>x = 1</script><!-- c -->A_b __ ab abc",)]
    df = spark.createDataFrame(rows, "text string")
    r = df.select(T.strip_markup(F.col("text")).alias("plain"),
                  T.tokenize(F.col("text")).alias("raw"),
                  T.QA_RULES.tokens(F.col("text")).alias("qa"),
                  T.FORUM_RULES.tokens(F.col("text")).alias("forum")).first()
    assert r.plain == " Caf&eacute; &lt;b&gt; don't   A_b __ ab abc"
    assert r.qa == ["caf", "eacute", "a_b", "abc"]
    assert "t" not in r.forum and "don" not in r.forum and "ab" in r.forum and "__" in r.forum


def test_stop_words_equal_spark_default():
    from pyspark.ml.feature import StopWordsRemover
    from kindred.functions.stopwords import ENGLISH_STOP_WORDS
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_site_labels(spark):
    df = spark.createDataFrame([("allsites/woodcraft.meta.example.org.7zFOLDER/Users.xml",),
                                ("allsites/metalcasting.example.org.7zFOLDER/Users.xml",)], "p string")
    rows = df.select(T.is_meta_host(T.host_of(F.col("p"))).alias("meta"),
                     T.site_label(T.host_of(F.col("p"))).alias("site")).collect()
    assert [(r.meta, r.site) for r in rows] == [(True, "woodcraft"), (False, "metalcasting")]


def test_scores_csv_round_trip(spark):
    from kindred.sources.sinks import read_scores_csv, write_single_csv
    # Made up for the test: names with commas, quotes, spaces and the text 'null'.
    names = [("a, jr", 0.9), ('say "hi"', 0.8), ("  padded ", 0.7), ("null", 0.6), ("[deleted]", 0.5), ("", 0.4)]
    df = spark.createDataFrame(names, "username string, score double").repartition(3)
    path = new_output_dir(spark, "test_csv") + "/csv"
    write_single_csv(df, path, [F.desc("score")])
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = [(r.username, r.score) for r in read_scores_csv(spark, path).collect()]
    assert back == names


def test_target_text_file_keeps_line_order(spark):
    from kindred.operators.corpus import target_documents
    from kindred.sources.text_files import read_target_text
    folder = new_output_dir(spark, "test_target_text")
    os.makedirs(folder, exist_ok=True)
    # Made up for the test: a target text with an empty line and padded lines.
    with open(os.path.join(folder, "target.txt"), "w") as f:
        f.write("How do I restore oak furniture\n\n  Which chisel for oak?  \n")
    lines = read_target_text(spark, folder)
    assert [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()] == [
        (1, "How do I restore oak furniture"), (2, ""), (3, "  Which chisel for oak?  ")]
    doc = target_documents(lines).first()
    assert doc.text == "How do I restore oak furniture    Which chisel for oak?  " and doc.n_lines == 3


def test_dense_cosine_worked_case(spark):
    from kindred.operators.similarity import array_cosine
    df = spark.createDataFrame([([1.0, 0.0],), ([0.5, 0.5],), ([0.0, 1.0],), ([0.0, 0.0],)], "m array<double>")
    got = [r.s for r in df.select(array_cosine(F.col("m"), F.array(F.lit(1.0), F.lit(0.0))).alias("s")).collect()]
    assert abs(got[0] - 1) < 1e-12 and abs(got[1] - 0.707107) < 1e-6 and got[2] == 0 and got[3] is None


def test_link_list_round_trip(spark):
    from kindred.plans.exports import parse_link_lines
    from kindred.sources.sinks import read_lines, write_lines
    # Made up for the test: names with spaces and case kept, not URL-encoded.
    links = ["https://forum.example.com/user/Mossy Fox", "https://forum.example.com/message/compose/?to=a-b",
             "https://elsewhere.example.com/x"]
    path = new_output_dir(spark, "test_links") + "/links"
    write_lines(spark.createDataFrame([(x,) for x in links], "link string").coalesce(1), "link", path)
    back = read_lines(spark, path)
    assert [r.link for r in back.collect()] == links
    parsed = parse_link_lines(back.selectExpr("1L AS export_id", "1L AS line_no", "link AS line")).collect()
    assert [(r.kind, r.username) for r in parsed] == [("profile", "Mossy Fox"), ("message", "a-b"), ("other", None)]
