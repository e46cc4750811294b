"""Term counts, vocabulary, inverse document frequency and TF-IDF as long tables.

A document's weights are rows ``(is_target, <name>, term, tf, weight)`` rather than a
vector column: scoring then stays a join plus an aggregation inside Catalyst, and the
table is checkable with plain SQL. Vectors are built only for topic models.

Counting works on fragments (one post, one comment) instead of whole author documents
whenever that gives the same counts, so no task ever holds the full text of a prolific
author: tokens are counted per fragment and the counts are summed per author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions.text import MARKUP_KINDS, TokenRules, may_open_markup
from kindred.operators import corpus
from kindred.operators.ranking import rank_by
from kindred.session import new_output_dir
from kindred.sources.sinks import store

MAX_TERMS = 262144


def explode_terms(df: DataFrame, text_col: str, rules: TokenRules, keys: list[str]) -> DataFrame:
    """One row per kept token occurrence: (*keys, term). The stop-word and length filters
    run on the exploded column, inside generated code."""
    return (df.select(*keys, F.explode(rules.terms(F.col(text_col))).alias("term"))
            .where(rules.keep(F.col("term"))))


def count_terms(df: DataFrame, text_col: str, rules: TokenRules, keys: list[str]) -> DataFrame:
    """Term counts per document: (*keys, term, tf)."""
    return (explode_terms(df, text_col, rules, keys)
            .groupBy(*keys, "term").agg(F.count("*").alias("tf")))


def fragment_term_counts(fragments: DataFrame, members: DataFrame, doc_keys: list[str], owner: list[str],
                         order: list[str], sep: str, rules: TokenRules, work_dir: str | None = None) -> DataFrame:
    """Term counts per document, where a document is the fragments of its members: (*doc_keys, term, tf).

    ``members`` maps ``owner``, which says whose a fragment is, to ``doc_keys``; a document joins
    its fragments by ``sep`` in the order of ``owner`` and ``order``. Fragments are tokenised one
    by one and counts summed per document. That equals tokenising the whole document except where
    markup opened in one fragment closes in a later one: those fragments, and the ones between
    them, are counted again as one text (see :func:`count_corrections`).

    The counts per owner are written under ``work_dir`` (a fresh folder of the shared folder by
    default), since two steps read them. So are the members whose documents are counted again:
    their number is then known before texts are joined to them, and few of them move no other text.
    """
    folder = work_dir or new_output_dir(fragments.sparkSession, "term_counts")
    frag = corpus.spread(fragments.dropna(subset=owner).where(F.col("text") != ""))
    flag = may_open_markup(F.col("text")) if rules.strip_markup else F.lit(False)
    # Flag and token array are computed below the explode: expressions written next to a
    # generator would be evaluated once per generated row.
    per_fragment = frag.select(*owner, flag.alias("_open"), rules.terms(F.col("text")).alias("_terms"))
    rows = (per_fragment.select(*owner, "_open", F.explode_outer("_terms").alias("_t"))
            .select(*owner, "_open", F.when(rules.keep(F.col("_t")), F.col("_t")).alias("term")))
    per_owner = store(rows.groupBy(*owner, "term").agg(F.count("term").alias("tf"), F.max("_open").alias("_open")),
                      f"{folder}/owner_term_counts")
    counted = per_owner.where(F.col("term").isNotNull()).join(members, owner).select(*doc_keys, "term", "tf")
    if rules.strip_markup:
        open_docs = members.join(per_owner.where("_open").select(*owner).distinct(), owner).select(*doc_keys).distinct()
        open_members = store(members.join(open_docs, doc_keys, "left_semi"), f"{folder}/open_members")
        placed = frag.join(open_members, owner)
        counted = counted.unionByName(count_corrections(placed, doc_keys, [*owner, *order], sep, rules))
    return counted.groupBy(*doc_keys, "term").agg(F.sum("tf").alias("tf")).where("tf > 0")


def count_corrections(placed: DataFrame, doc_keys: list[str], order: list[str], sep: str, rules: TokenRules) -> DataFrame:
    """What joining fragments changes in their documents' term counts: (*doc_keys, term, tf), signed.

    A fragment that leaves markup open is joined with those up to the first that could close it;
    overlapping stretches become one. Markup never reaches beyond such a stretch, so each is
    counted by itself. Only marks and order keys are sorted per document; texts move for the
    stretches alone, and markup that nothing closes joins nothing.
    """
    text = F.col("text")
    marks = [F.struct(text.rlike(o).alias("opens"), text.rlike(c).alias("closes")).alias(f"_m{i}") for i, (o, c) in enumerate(MARKUP_KINDS)]
    identity = [*order, "_head", "_hash"]  # equal order keys are ordered by text
    named = placed.withColumns({"_head": F.substring(text, 1, 64), "_hash": F.xxhash64(text)})
    forward = Window.partitionBy(*doc_keys).orderBy(*identity)
    backward = Window.partitionBy(*doc_keys).orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*doc_keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    closing = [F.when(F.col(f"_m{i}.opens"), F.last(F.when(F.col(f"_m{i}.closes"), F.col("_at")), ignorenulls=True).over(backward))
               for i in range(len(marks))]
    stretches = (named.select(*dict.fromkeys([*doc_keys, *identity]), *marks).withColumn("_at", F.row_number().over(forward))
                 .withColumn("_end", F.greatest(*closing)).withColumn("_reached", F.max("_end").over(earlier))
                 .withColumn("_new", F.coalesce(F.col("_at") > F.col("_reached"), F.lit(True)).cast("int"))
                 .withColumn("_stretch", F.col("_new") + F.coalesce(F.sum("_new").over(earlier), F.lit(0)))
                 .where(F.col("_end").isNotNull() | (F.col("_new") == 0))
                 .select(*dict.fromkeys([*doc_keys, *identity]), "_at", "_stretch"))
    texts = named.join(stretches.select(*identity).distinct(), identity, "left_semi").select(*identity, "text").dropDuplicates(identity)
    pieces = stretches.join(texts, identity)
    joined = pieces.groupBy(*doc_keys, "_stretch").agg(corpus.ordered_concat(["_at"], "text", sep).alias("text"))
    alone = count_terms(pieces, "text", rules, doc_keys).withColumn("tf", -F.col("tf"))
    return count_terms(joined, "text", rules, doc_keys).unionByName(alone)


def qa_author_term_counts(fragments: DataFrame, directory: DataFrame, rules: TokenRules,
                          work_dir: str | None = None) -> DataFrame:
    """Term counts of every Q&A author document (users merged by display name):
    (username, term, tf). Equal to tokenising :func:`corpus.author_documents`."""
    members = directory.select("site", "user_id", F.col("display_name").alias("username"))
    return fragment_term_counts(fragments, members, ["username"], ["site", "user_id"], ["kind", "seq"], " ", rules, work_dir)


def unresolved_term_counts(fragments: DataFrame, directory: DataFrame, rules: TokenRules) -> DataFrame:
    """Term counts of posts and comments without a known user: (username, term, tf).

    Those without an owner are named '', those whose owner has no user row on their site 'null'.
    Each is tokenised by itself.
    """
    texts = fragments.where(F.col("kind").isin(corpus.POST, corpus.COMMENT) & (F.col("text") != ""))
    lost = texts.join(directory.select("site", "user_id").distinct(), ["site", "user_id"], "left_anti")
    return count_terms(lost.withColumn("username", F.when(F.col("user_id").isNull(), "").otherwise("null")), "text", rules, ["username"])


def qa_user_term_counts(fragments: DataFrame, directory: DataFrame, rules: TokenRules,
                        work_dir: str | None = None) -> DataFrame:
    """Term counts of every Q&A user document (one per site and user id):
    (site, user_id, term, tf). Equal to tokenising :func:`corpus.user_documents`."""
    members = directory.select("site", "user_id").distinct()
    return fragment_term_counts(fragments, members, ["site", "user_id"], ["site", "user_id"], ["kind", "seq"], " ", rules, work_dir)


def with_target(author_tf: DataFrame, target_tf: DataFrame, name_col: str) -> DataFrame:
    """Stack author and target counts: (is_target, <name_col>, term, tf); the target's name is ''."""
    authors = author_tf.select(F.lit(False).alias("is_target"), name_col, "term", "tf")
    target = target_tf.select(F.lit(True).alias("is_target"), F.lit("").alias(name_col), "term", "tf")
    return authors.unionByName(target)


def term_statistics(tf: DataFrame, min_df: int = 1) -> DataFrame:
    """Corpus count and document frequency of every term in at least ``min_df`` documents."""
    return (tf.groupBy("term")
            .agg(F.sum("tf").cast("long").alias("term_count"), F.count("*").cast("long").alias("doc_freq"))
            .where(F.col("doc_freq") >= min_df))


def vocabulary(tf: DataFrame, min_df: int = 1, max_terms: int = MAX_TERMS) -> DataFrame:
    """Terms in at least ``min_df`` documents: (term_id, term, term_count, doc_freq).

    term_id counts from 0 by descending corpus count, then term; only the first
    ``max_terms`` are kept. Numbering is distributed (see :func:`rank_by`).
    """
    ranked = rank_by(term_statistics(tf, min_df), [F.desc("term_count"), F.asc("term")], rank_col="_rank")
    return (ranked.where(F.col("_rank") <= max_terms)
            .select((F.col("_rank") - 1).cast("int").alias("term_id"), "term", "term_count", "doc_freq"))


def idf_column(n_docs: Column, doc_freq: Column) -> Column:
    """ln((N + 1) / (df + 1)), Spark ML's smoothed inverse document frequency."""
    return F.log((n_docs + F.lit(1.0)) / (doc_freq + F.lit(1.0)))


def inverse_document_frequency(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """(term, doc_freq, idf) for every vocabulary term; ``n_docs`` is a scalar column."""
    return vocab.select("term", "doc_freq", idf_column(n_docs, F.col("doc_freq")).alias("idf"))


def tfidf(tf: DataFrame, terms: DataFrame, n_docs: Column, name_col: str) -> DataFrame:
    """Weights of every (document, term) for ``terms`` (term, doc_freq): (is_target, <name_col>,
    term, tf, weight). The number of terms grows with the corpus, so Spark picks the join by size.
    """
    idf = inverse_document_frequency(terms, n_docs).select("term", "idf")
    return (tf.join(idf, "term")
            .select("is_target", name_col, "term", F.col("tf").cast("long").alias("tf"),
                    (F.col("tf") * F.col("idf")).alias("weight")))


def document_count(docs: DataFrame) -> Column:
    """Number of rows of ``docs`` as a scalar subquery column, evaluated once per query."""
    return docs.select(F.count("*")).scalar()
