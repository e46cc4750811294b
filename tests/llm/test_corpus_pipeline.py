from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_any_language_label_stay(spark, tmp_path):
    rows = [(1, "some words", None), (2, "øre", None), (3, "12 !?", None), (4, "", None), (5, None, None), (6, "語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 2, 6]


def test_one_row_of_each_group_stays(spark, tmp_path):
    a, b, c = (" ".join(f"{word}{i}" for i in range(300)) for word in "abc")
    rows = [(3, a, "x"), (3, a, "x"), (3, a, "y"), (5, a, "x"), (None, a, "x"),  # repeated rows, other columns, no id
            (5, b, "x"), (7, b + " more", "x"),  # an id whose other text is a copy
            (None, c, "x"), (None, c, "x"), (None, c, "y"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "alone"), (0, c), (3, a), (5, b)]


def test_all_stages_on_odd_rows(spark, documents, tmp_path):
    # Made up: nulls, repeated rows, and columns with names that the stages use themselves.
    text = "The quick brown fox jumps over the lazy dog while Ann reads, born 1987-02-28. "
    rows = [(i, text * 3 + f"number {i} " * i, "en", f"s{i % 4}") for i in range(30)]
    rows += [(100, None, None, None), (101, "", "en", "s1"), (5, rows[5][1], "en", "s1"), (None, "some more words here", None, None)]
    table = documents(rows)
    for name in ("_key", "_n", "_first", "row", "size", "n_replaced", "lang_pred", "positions"):
        table = table.withColumn(name, F.lit("given"))
    for docs, folder in ((table, "odd"), (table.limit(0), "empty")):
        docs.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES:
            docs.write.parquet(f"{tmp_path}/{folder}/{name}")
            before, docs = docs, stage(spark, spark.read.parquet(f"{tmp_path}/{folder}/{name}"), str(tmp_path))
            assert name == "packing" or docs.columns == before.columns
        packed = docs.collect()
        assert bool(packed) == (folder == "odd") and corpus_pipeline.run(spark, f"{tmp_path}/{folder}").columns == docs.columns
