"""Topic-model jobs over the Q&A and forum corpora.

Models are fitted on the TF-IDF weight vectors (one per document, the target included) with a
fixed seed and saved with their vocabulary under the shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.text import QA_RULES, message_url, profile_url
from kindred.operators import corpus, topics
from kindred.operators.corpus import DELETED
from kindred.operators.ranking import rank_by, top_k
from kindred.operators.variational import Topics, log_likelihood_bound, mixtures
from kindred.operators.weighting import document_count, inverse_document_frequency, qa_user_term_counts
from kindred.plans import forum, qa
from kindred.session import new_output_dir
from kindred.sources.sinks import store, write_lines, write_single_csv
from kindred.sources.tables import read_qa

QA_TOPICS = 5
FORUM_TOPICS = 160
MAX_ITER = 10


@dataclass
class TopicModel:
    """A fitted model with what it was fitted on."""

    model: Topics
    vocab: DataFrame      # (term_id, term, term_count, doc_freq), stored
    vectors: DataFrame    # (is_target, <name>, indices, values), stored
    name_col: str
    path: str
    k: int


@dataclass
class TopicInputs:
    """What models of one corpus are fitted on."""

    vocab: DataFrame
    vectors: DataFrame
    name_col: str
    path: str


def _inputs(spark: SparkSession, corpus_name: str, tables_dir: str, target_id: int = 1) -> TopicInputs:
    path = new_output_dir(spark, f"{corpus_name}_topics")
    if corpus_name == "qa":
        w = qa.qa_weights(spark, tables_dir, target_id=target_id, work_dir=path)
        name_col = "username"
    else:
        w = forum.forum_weights(spark, tables_dir, target_id=target_id, work_dir=path)
        name_col = "author"
    vocab = store(w.vocab, f"{path}/vocabulary") if corpus_name == "qa" else w.vocab
    if corpus_name == "qa":
        docs = w.tf.select("is_target", name_col).distinct()
    else:
        docs = w.documents
    vectors = topics.weight_vectors(w.weights, vocab, docs, ["is_target", name_col], f"{path}/vectors")
    return TopicInputs(vocab=vocab, vectors=vectors, name_col=name_col, path=path)


def _fit(spark: SparkSession, corpus_name: str, tables_dir: str, k: int, inputs: TopicInputs | None = None) -> TopicModel:
    given = inputs or _inputs(spark, corpus_name, tables_dir)
    path = f"{given.path}/k{k}"
    model = topics.fit_topics(given.vectors, given.vocab, k, ["is_target", given.name_col], MAX_ITER)
    model.save(spark, f"{path}/model")
    return TopicModel(model=model, vocab=given.vocab, vectors=given.vectors, name_col=given.name_col, path=path, k=k)


# ---------------------------------------------------------------------------------------
# Q&A, 5 topics
# ---------------------------------------------------------------------------------------

def qa_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the 5-topic Q&A model and describe it in one row; model and vocabulary are saved."""
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    return (m.vectors.agg(F.count("*").alias("documents"))
            .select(F.lit(m.k).cast("int").alias("k"),
                    m.vocab.select(F.count("*")).scalar().alias("vocab_size"),
                    "documents", F.lit(MAX_ITER).cast("int").alias("max_iter"),
                    F.lit(topics.SEED).cast("long").alias("seed")))


def _metrics(m: TopicModel) -> tuple[float, float]:
    """Variational lower bound on the log likelihood of the model's own corpus, and the
    upper bound on log perplexity: the negated bound over the corpus total of vector entries."""
    ll = log_likelihood_bound(m.vectors, m.model)
    total = m.vectors.select(F.sum(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x))).first()[0] or 0.0
    return ll, (-ll / total if total else float("nan"))


def qa_topic_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower bound on log likelihood and upper bound on log perplexity of the Q&A model."""
    ll, lp = _metrics(_fit(spark, "qa", tables_dir, QA_TOPICS))
    return spark.createDataFrame([(ll, lp)], "log_likelihood double, log_perplexity double")


def qa_topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Q&A topic's ten heaviest words with weights: (topic, rank, word, weight).

    The fitted model and vocabulary are saved; the fit's bounds are written beside them.
    """
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    ll, lp = _metrics(m)
    spark.createDataFrame([(ll, lp)], "log_likelihood double, log_perplexity double") \
        .write.mode("errorifexists").parquet(f"{m.path}/fit_metrics")
    return store(topics.topic_terms(m.model, m.vocab, 10), f"{m.path}/topic_terms_summary")


def qa_topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Q&A topic's ten heaviest words as one array."""
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    return topics.topic_words(topics.topic_terms(m.model, m.vocab, 10))


def qa_topic_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Q&A topic's ten heaviest words paired with their weights."""
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    return topics.topic_word_weights(topics.topic_terms(m.model, m.vocab, 10))


def qa_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Q&A document's distribution over the five topics."""
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    return mixtures(m.vectors, m.model, ["is_target", "username"])


def qa_topic_author_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q&A authors ranked by cosine of their topic mixture to the target's."""
    stored = store(qa_topic_mixtures(spark, tables_dir), new_output_dir(spark, "qa_topic_author_match"))
    scores = topics.score_mixtures(stored, "username").where(F.col("score").isNotNull())
    return rank_by(scores, [F.desc("score"), F.asc("username")]).select("username", "score", "rank")


def qa_topic_site_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each Q&A site's writing belongs to each topic: (site, topic, documents, site_documents, share).

    The saved model of the author corpus is applied to user documents, on which it was not
    fitted, weighted by the corpus' own document frequencies. A document belongs to its largest
    topic, ties to the smaller number; documents without a known term are left out.
    """
    m = _fit(spark, "qa", tables_dir, QA_TOPICS)
    model = Topics.load(spark, f"{m.path}/model")
    users, posts, comments = read_qa(spark, tables_dir)
    directory = corpus.user_directory(users)
    tf = qa_user_term_counts(corpus.qa_fragments(users, posts, comments), directory, QA_RULES, f"{m.path}/users")
    idf = inverse_document_frequency(m.vocab, document_count(m.vectors)).select("term", "idf")
    weights = store(tf.join(idf, "term").where("idf > 0").select("site", "user_id", "term", (F.col("tf") * F.col("idf")).alias("weight")),
                    f"{m.path}/user_weights")
    keys = ["site", "user_id"]
    vectors = topics.weight_vectors(weights, m.vocab, weights.select(*keys), keys, f"{m.path}/user_vectors")
    largest = (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int").alias("topic")
    found = mixtures(vectors, model, keys).select(*keys, largest)
    counts = found.join(directory.distinct(), keys).groupBy("site", "topic").agg(F.count("*").alias("documents"))
    counts = store(counts, f"{m.path}/site_topics")
    totals = counts.groupBy("site").agg(F.sum("documents").alias("site_documents"))
    every = totals.select("site", "site_documents", F.explode(F.sequence(F.lit(0), F.lit(QA_TOPICS - 1))).alias("topic"))
    return (every.join(counts, ["site", "topic"], "left")
            .select("site", "topic", F.coalesce("documents", F.lit(0)).alias("documents"), "site_documents",
                    (F.coalesce("documents", F.lit(0)) / F.col("site_documents")).alias("share")))


# ---------------------------------------------------------------------------------------
# Forum, 160 topics
# ---------------------------------------------------------------------------------------

def forum_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forum author's and the target's distribution over the 160 topics."""
    return _author_mixtures(_fit(spark, "forum", tables_dir, FORUM_TOPICS))


def _author_mixtures(m: TopicModel) -> DataFrame:
    return mixtures(m.vectors, m.model, ["is_target", "author"])


def forum_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 160-topic forum model's topic table, ten words per topic; written as a table."""
    m = _fit(spark, "forum", tables_dir, FORUM_TOPICS)
    return store(topics.topic_terms(m.model, m.vocab, 10), new_output_dir(spark, "forum_topic_terms"))


def forum_topic_scores(m: TopicModel) -> DataFrame:
    """Every forum author with a non-zero mixture, scored against the target's mixture."""
    return topics.score_mixtures(store(_author_mixtures(m), f"{m.path}/mixtures"), "author").where(F.col("score").isNotNull())


def forum_author_match(spark: SparkSession, tables_dir: str, k: int = 15, out_dir: str | None = None) -> DataFrame:
    """The k forum authors whose topic mixture is closest to the target's.

    Writes the topic table and all scores (one headerless CSV file, best first) under
    ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "forum_author_match")
    m = _fit(spark, "forum", tables_dir, FORUM_TOPICS)
    topics.topic_terms(m.model, m.vocab, 10).write.mode("errorifexists").parquet(f"{out_dir}/topic_terms")
    scores = store(forum_topic_scores(m), f"{out_dir}/scores")
    write_single_csv(scores, f"{out_dir}/scores_csv", [F.desc("score"), F.asc("author")])
    return top_k(scores, [F.desc("score"), F.asc("author")], k).select("author", "score", "rank")


def forum_author_match_by_community(spark: SparkSession, tables_dir: str, community: str | None = None) -> DataFrame:
    """The topic-space ranking within each forum community, or in ``community`` alone, to invite
    from one community into a sister community: (community, author, score, rank).

    An author's whole writing counts, so the score is the same in every community. Ranks are
    numbered over the whole table, less those of the communities before.
    """
    folder = new_output_dir(spark, "forum_author_match_by_community")
    scores = store(forum_topic_scores(_fit(spark, "forum", tables_dir, FORUM_TOPICS)), f"{folder}/scores")
    active = forum.current(spark, tables_dir, "author", "community").select("community", "author").distinct()
    if community is not None:
        active = active.where(F.col("community") == community)
    ranked = store(rank_by(active.join(scores, "author"), ["community", F.desc("score"), "author"], "_overall"), f"{folder}/ranked")
    first = ranked.groupBy("community").agg(F.min("_overall").alias("_first"))
    return ranked.join(first, "community").select("community", "author", "score", (F.col("_overall") - F.col("_first") + 1).alias("rank"))


def forum_outreach_export(spark: SparkSession, tables_dir: str, threshold: float = 0.7,
                          out_dir: str | None = None) -> DataFrame:
    """Forum authors of the topic ranking scoring above ``threshold``, with profile and
    message links, also written as two one-URL-per-line text folders."""
    out_dir = out_dir or new_output_dir(spark, "forum_outreach_export")
    scores = forum_topic_scores(_fit(spark, "forum", tables_dir, FORUM_TOPICS))
    kept = store(scores.where((F.col("score") > threshold) & (F.col("author") != DELETED))
                 .select("author", "score", profile_url(F.col("author")).alias("profile_url"),
                         message_url(F.col("author")).alias("message_url")), f"{out_dir}/shortlist")
    ordered = kept.orderBy(F.desc("score"), "author")
    write_lines(ordered, "profile_url", f"{out_dir}/profile_links")
    write_lines(ordered, "message_url", f"{out_dir}/message_links")
    return kept


def target_topic_profile(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The target's n heaviest forum topics with their shares and words."""
    m = _fit(spark, "forum", tables_dir, FORUM_TOPICS)
    target = mixtures(m.vectors.where(F.col("is_target")), m.model, ["is_target"])
    heavy = topics.heaviest_topics(target, n)
    words = topics.topic_words(topics.topic_terms(m.model, m.vocab, 10))
    return heavy.join(words, "topic").select("rank", "topic", "share", "words")


def topic_count_sweep(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (5, 10, 20, 40, 80, 160)) -> DataFrame:
    """Fit the forum model for several topic counts and report the fit bounds of each."""
    rows, inputs = [], _inputs(spark, "forum", tables_dir)
    for k in ks:
        m = _fit(spark, "forum", tables_dir, k, inputs)
        ll, lp = _metrics(m)
        rows.append((k, ll, lp))
    return spark.createDataFrame(rows, "k int, log_likelihood double, log_perplexity double")
