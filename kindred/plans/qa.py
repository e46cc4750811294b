"""Q&A jobs: directory, fragments, documents, tokens, weights and author rankings.

Each public job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that must leave files behind write them under a fresh folder of the
shared folder (see :func:`kindred.session.new_output_dir`) unless ``out_dir`` is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.text import QA_RULES, host_of, strip_markup
from kindred.operators import corpus
from kindred.operators.blocks import BLOCK_SIZE
from kindred.operators.neighbors import approximate_neighbors, exact_neighbors
from kindred.operators.ranking import rank_by, top_k, top_k_per_group
from kindred.operators.similar import similar_pairs
from kindred.operators.similarity import score_against_target, term_contributions
from kindred.operators.targets import best_per_target, ranking_quality, score_targets
from kindred.operators.weighting import (MAX_TERMS, count_terms, document_count, fragment_term_counts,
                                         inverse_document_frequency, qa_author_term_counts,
                                         qa_user_term_counts, term_statistics, tfidf, unresolved_term_counts,
                                         vocabulary, with_target)
from kindred.session import new_output_dir
from kindred.sources.sinks import store, write_lines, write_single_csv
from kindred.sources.tables import read_qa, read_table


def _inputs(spark: SparkSession, tables_dir: str, sites: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The user directory and all fragments, of ``sites`` only if given."""
    users, posts, comments = read_qa(spark, tables_dir)
    directory, fragments = corpus.user_directory(users), corpus.qa_fragments(users, posts, comments)
    if sites is None:
        return directory, fragments
    return directory.where(F.col("site").isin(sites)), fragments.where(F.col("site").isin(sites))


# ---------------------------------------------------------------------------------------
# Corpus
# ---------------------------------------------------------------------------------------

def qa_user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id-to-name table of Q&A users per non-meta site: (site, user_id, display_name)."""
    users, _, _ = read_qa(spark, tables_dir)
    return corpus.user_directory(users)


def qa_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All Q&A text pieces (profiles, posts with tags, comments) with site and author id."""
    return _inputs(spark, tables_dir)[1]


def qa_unresolved_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and kind, posts and comments without an owner or with an unknown owner."""
    directory, fragments = _inputs(spark, tables_dir)
    return corpus.unresolved_fragments(fragments, directory)


def qa_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per Q&A user per site, named by display name."""
    directory, fragments = _inputs(spark, tables_dir)
    return corpus.user_documents(fragments, directory).select("site", "user_id", "display_name", "text")


def qa_author_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User documents merged by display name across sites: (username, text, n_users)."""
    directory, fragments = _inputs(spark, tables_dir)
    return corpus.author_documents(corpus.user_documents(fragments, directory))


def target_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's lines folded into one document: (target_id, text, n_lines)."""
    return corpus.target_documents(read_table(spark, tables_dir, "target_lines"))


def qa_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned token array of every Q&A author document that keeps a token."""
    docs = qa_author_documents(spark, tables_dir)
    return (docs.select("username", QA_RULES.tokens(F.col("text")).alias("tokens"))
            .where(F.size("tokens") > 0))


def markup_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every post body of non-meta sites: (site, post_id, text)."""
    posts = corpus.with_site(read_table(spark, tables_dir, "qa_posts"))
    return posts.select("site", "post_id", strip_markup(F.col("body")).alias("text"))


def attribute_sites(names: DataFrame, directory: DataFrame, sites: list[str] | None = None) -> DataFrame:
    """Attach to each ``username`` the first site, in priority order, with a user of that
    exact display name; names found nowhere get the last site.

    With ``sites=None`` the order is the site labels ascending, and no site list has to be
    collected: the first site is the smallest label, the fallback the largest.
    """
    if sites is None:
        first = directory.groupBy(F.col("display_name").alias("username")).agg(F.min("site").alias("site"))
        fallback = directory.select(F.max("site")).scalar()
    else:
        order = F.array(*[F.lit(s) for s in sites])
        listed = directory.where(F.col("site").isin(*sites))
        first = (listed.groupBy(F.col("display_name").alias("username"))
                 .agg(F.min(F.array_position(order, F.col("site"))).alias("_p"))
                 .select("username", F.element_at(order, F.col("_p").cast("int")).alias("site")))
        fallback = F.lit(sites[-1])
    return (names.join(first, "username", "left")
            .withColumn("site", F.coalesce(F.col("site"), fallback)))


def site_attribution(spark: SparkSession, tables_dir: str, sites: list[str] | None = None) -> DataFrame:
    """Each Q&A author name with the one site it is attributed to: (username, site)."""
    directory, fragments = _inputs(spark, tables_dir)
    # Authors are the names of users with some non-empty text; no document is assembled.
    with_text = (fragments.where(F.col("user_id").isNotNull() & (F.col("text") != ""))
                 .select("site", "user_id").distinct())
    names = (directory.join(with_text, ["site", "user_id"], "left_semi")
             .select(F.col("display_name").alias("username")).distinct())
    return attribute_sites(names, directory, sites).select("username", "site")


def cross_site_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names used on two or more sites, with how many user rows and accounts share them."""
    users, _, _ = read_qa(spark, tables_dir)
    named = (corpus.with_site(users)
             .where(F.col("user_id").isNotNull() & F.col("display_name").isNotNull()
                    & (F.col("display_name") != "")))
    return (named.groupBy("display_name")
            .agg(F.array_sort(F.collect_set("site")).alias("sites"),
                 F.count("*").alias("n_users"),
                 F.count_distinct("account_id").alias("n_accounts"))
            .withColumn("n_sites", F.size("sites").cast("long"))
            .where(F.col("n_sites") >= 2)
            .select("display_name", "sites", "n_sites", "n_users", "n_accounts"))


def qa_site_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: users, questions, answers, comments, user documents and their token count.

    Token counts are summed from per-fragment counts (see
    :func:`kindred.operators.weighting.qa_user_term_counts`), so no user's text is assembled.
    """
    users, posts, comments = read_qa(spark, tables_dir)
    directory = corpus.user_directory(users)
    fragments = corpus.qa_fragments(users, posts, comments)
    n_users = directory.groupBy("site").agg(F.count("*").alias("users"))
    n_posts = (corpus.with_site(posts).groupBy("site")
               .agg(F.count_if(F.col("post_type_id") == 1).alias("questions"),
                    F.count_if(F.col("post_type_id") == 2).alias("answers")))
    n_comments = corpus.with_site(comments).groupBy("site").agg(F.count("*").alias("comments"))
    # A user has a document when a fragment of theirs is non-empty; one row per directory row.
    with_text = (fragments.where(F.col("user_id").isNotNull() & (F.col("text") != ""))
                 .select("site", "user_id").distinct())
    n_docs = directory.join(with_text, ["site", "user_id"]).groupBy("site").agg(F.count("*").alias("documents"))
    dir_rows = directory.groupBy("site", "user_id").agg(F.count("*").alias("_rows"))
    words = (qa_user_term_counts(fragments, directory, QA_RULES).groupBy("site", "user_id")
             .agg(F.sum("tf").alias("_w")).join(dir_rows, ["site", "user_id"])
             .groupBy("site").agg(F.sum(F.col("_w") * F.col("_rows")).alias("words")))
    sites = directory.select("site").unionByName(corpus.with_site(posts).select("site")) \
        .unionByName(corpus.with_site(comments).select("site")).distinct()
    out = sites
    for part in (n_users, n_posts, n_comments, n_docs, words):
        out = out.join(part, "site", "left")
    counts = ["users", "questions", "answers", "comments", "documents", "words"]
    return out.select("site", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


# ---------------------------------------------------------------------------------------
# Weights
# ---------------------------------------------------------------------------------------

@dataclass
class QaWeights:
    """The Q&A term tables for one target: counts, vocabulary, document count and weights."""

    tf: DataFrame          # (is_target, username, term, tf), all kept tokens
    n_docs: Column         # scalar: documents with at least one token, target included
    weights: DataFrame     # (is_target, username, term, tf, weight), every term in min_df documents
    min_df: int
    max_terms: int

    @property
    def vocab(self) -> DataFrame:
        """(term_id, term, term_count, doc_freq), numbered."""
        return vocabulary(self.tf, min_df=self.min_df, max_terms=self.max_terms)


def qa_weights(spark: SparkSession, tables_dir: str, target_id: int = 1, min_df: int = 1,
               max_terms: int = MAX_TERMS, work_dir: str | None = None,
               sites: list[str] | None = None, keep_unresolved: bool = False) -> QaWeights:
    """Build the Q&A TF-IDF tables for one target, from the texts of ``sites`` or of all.

    Term counts and weights are written under ``work_dir`` (a fresh folder of the shared
    folder by default) because several steps read each of them. Every term is weighted;
    ``max_terms`` bounds the numbered vocabulary only.
    """
    directory, fragments = _inputs(spark, tables_dir, sites)
    target = corpus.target_document(read_table(spark, tables_dir, "target_lines"), target_id)
    return weigh_authors(fragments, directory, target, min_df, max_terms, work_dir, keep_unresolved)


def weigh_authors(fragments: DataFrame, directory: DataFrame, target: DataFrame, min_df: int = 1,
                  max_terms: int = MAX_TERMS, work_dir: str | None = None, keep_unresolved: bool = False) -> QaWeights:
    """TF-IDF tables of the authors in ``directory`` and one ``target`` document (column text).

    With ``keep_unresolved``, text without a known user counts for the authors '' and 'null'.
    """
    folder = work_dir or new_output_dir(fragments.sparkSession, "qa_weights")
    author_tf = qa_author_term_counts(fragments, directory, QA_RULES, folder)
    if keep_unresolved:
        author_tf = (author_tf.unionByName(unresolved_term_counts(fragments, directory, QA_RULES))
                     .groupBy("username", "term").agg(F.sum("tf").alias("tf")))
    target_tf = count_terms(target, "text", QA_RULES, [])
    tf = store(with_target(author_tf, target_tf, "username"), f"{folder}/term_counts")
    n_docs = document_count(tf.select("is_target", "username").distinct())
    weights = store(tfidf(tf, term_statistics(tf, min_df), n_docs, "username"), f"{folder}/weights")
    return QaWeights(tf=tf, n_docs=n_docs, weights=weights, min_df=min_df, max_terms=max_terms)


def qa_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 1) -> DataFrame:
    """Vocabulary of the Q&A corpus with target 1: (term_id, term, term_count, doc_freq)."""
    return qa_weights(spark, tables_dir, min_df=min_df).vocab


def qa_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count of each vocabulary term in each Q&A document, the target included."""
    w = qa_weights(spark, tables_dir)
    return w.tf.join(w.vocab.select("term"), "term", "left_semi").select("is_target", "username", "term", F.col("tf").cast("long").alias("tf"))


def qa_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of every Q&A vocabulary term: (term, doc_freq, idf)."""
    w = qa_weights(spark, tables_dir)
    return inverse_document_frequency(w.vocab, w.n_docs)


def qa_tfidf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF weights of every Q&A document as a long table, written as Parquet."""
    out_dir = out_dir or new_output_dir(spark, "qa_tfidf")
    w = qa_weights(spark, tables_dir)
    weights = w.weights.join(w.vocab.select("term"), "term", "left_semi")
    return store(weights, f"{out_dir}/weights").select("is_target", "username", "term", "weight")


def qa_target_scores(spark: SparkSession, tables_dir: str, target_id: int = 1) -> DataFrame:
    """Cosine of every Q&A author document to the target, before any filtering."""
    w = qa_weights(spark, tables_dir, target_id=target_id)
    scores = score_against_target(w.weights, "username")
    authors = w.tf.where(~F.col("is_target")).select("username").distinct()
    return authors.join(scores, "username", "left").select("username", "score")


def qa_score_one_user(spark: SparkSession, tables_dir: str, username: str = "Community",
                      target_id: int = 1) -> DataFrame:
    """The score of one named author, computed with whole-corpus weights (no row if unknown)."""
    return qa_target_scores(spark, tables_dir, target_id).where(F.col("username") == username)


def rank_authors(weights: DataFrame) -> DataFrame:
    """Authors with a non-zero norm ranked by score, then name: (username, score, rank)."""
    scores = score_against_target(weights, "username").where(F.col("score").isNotNull())
    return rank_by(scores.select("username", "score"), [F.desc("score"), F.asc("username")])


def qa_author_match(spark: SparkSession, tables_dir: str, target_id: int = 1,
                    out_dir: str | None = None, sites: list[str] | None = None,
                    keep_unresolved: bool = False) -> DataFrame:
    """Flagship: rank Q&A authors across all sites, or ``sites``, by TF-IDF cosine to one target text.

    The weight table is persisted by :func:`qa_weights`; the ranking is written under
    ``out_dir`` as a table and as one headerless CSV file ``username,score``, best first
    (``<out_dir>/ranking_csv``).
    """
    out_dir = out_dir or new_output_dir(spark, "qa_author_match")
    w = qa_weights(spark, tables_dir, target_id=target_id, sites=sites, keep_unresolved=keep_unresolved)
    ranking = store(rank_authors(w.weights), f"{out_dir}/ranking")
    write_single_csv(ranking.select("username", "score", "rank"), f"{out_dir}/ranking_csv", ["rank"],
                     columns=["username", "score"])
    return ranking.select("username", "score", "rank")


def qa_top_authors(spark: SparkSession, tables_dir: str, k: int = 5, target_id: int = 1) -> DataFrame:
    """The k Q&A authors that best match the target: (username, score, rank)."""
    w = qa_weights(spark, tables_dir, target_id=target_id)
    scores = score_against_target(w.weights, "username").where(F.col("score").isNotNull())
    return top_k(scores.select("username", "score"), [F.desc("score"), F.asc("username")], k)


def multi_target_match(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every target, its k best Q&A authors, each target with its own corpus and weights.

    All targets are scored in one pass over the author counts (see :mod:`kindred.operators.targets`).
    """
    # Author counts do not depend on the target: take them from the stored term counts.
    author_tf = qa_weights(spark, tables_dir).tf.where(~F.col("is_target")).select("username", "term", "tf")
    targets = corpus.target_documents(read_table(spark, tables_dir, "target_lines"))
    ranked = best_per_target(score_targets(author_tf, count_terms(targets, "text", QA_RULES, ["target_id"])), k)
    return ranked.select("target_id", F.col("rank").cast("long"), "username", "score")


def qa_match_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does a site's own question titles, used as target, rank the site's members first?

    Titles are not part of author documents, so each site is a target with a known answer: per
    site, its ranked members, the other ranked authors, and the share of pairs in which the member
    scores higher (see :func:`kindred.operators.targets.ranking_quality`). A title is tokenised by
    itself unless its markup stays open.
    """
    folder = new_output_dir(spark, "qa_match_backtest")
    directory, fragments = _inputs(spark, tables_dir)
    author_tf = store(qa_author_term_counts(fragments, directory, QA_RULES, folder), f"{folder}/author_counts")
    posts = corpus.with_site(read_table(spark, tables_dir, "qa_posts"))
    titles = posts.where("title is not null").select("site", "post_id", F.col("title").alias("text"))
    sites = posts.select("site").distinct()
    target_tf = store(fragment_term_counts(titles, sites.withColumn("target_id", F.col("site")), ["target_id"], ["site"],
                                           ["post_id"], " ", QA_RULES), f"{folder}/title_counts")
    scores = score_targets(author_tf, target_tf)
    scores.shared = store(scores.shared, f"{folder}/scores")
    members = directory.select(F.col("site").alias("target_id"), F.col("display_name").alias("username"))
    quality = ranking_quality(scores, members).withColumnRenamed("target_id", "site")
    return (sites.join(quality, "site", "left")
            .select("site", F.coalesce("members", F.lit(0)).alias("members"), F.coalesce("others", F.lit(0)).alias("others"), "auc"))


def author_pair_similarity(spark: SparkSession, tables_dir: str, name_a: str = "Community",
                           name_b: str = "Community") -> DataFrame:
    """Cosine between two named authors' TF-IDF vectors.

    One row when both have a document with tokens: 0 with no shared term, null when a norm
    is 0; no row otherwise.
    """
    w = qa_weights(spark, tables_dir)
    authors = w.weights.where(~F.col("is_target"))
    a = authors.where(F.col("username") == name_a).select("term", F.col("weight").alias("wa"))
    b = authors.where(F.col("username") == name_b).select("term", F.col("weight").alias("wb"))
    dot = a.join(b, "term").select(F.coalesce(F.sum(F.col("wa") * F.col("wb")), F.lit(0.0))).scalar()
    norm_a = a.select(F.sqrt(F.sum(F.col("wa") ** 2))).scalar()
    norm_b = b.select(F.sqrt(F.sum(F.col("wb") ** 2))).scalar()
    names = [name_a] if name_a == name_b else [name_a, name_b]
    present = (w.tf.where(~F.col("is_target") & F.col("username").isin(*names))
               .agg(F.count_distinct("username").alias("_n"))
               .where(F.col("_n") == len(names)))
    score = F.when((norm_a > 0) & (norm_b > 0), dot / (norm_a * norm_b))
    return present.select(F.lit(name_a).alias("name_a"), F.lit(name_b).alias("name_b"), score.alias("score"))


def qa_match_explanations(spark: SparkSession, tables_dir: str, k: int = 5, n_terms: int = 10,
                          target_id: int = 1) -> DataFrame:
    """For each of the k best authors, the terms contributing most to their score."""
    w = qa_weights(spark, tables_dir, target_id=target_id)
    scores = score_against_target(w.weights, "username").where(F.col("score").isNotNull())
    best = top_k(scores.select("username", "score"), [F.desc("score"), F.asc("username")], k)
    chosen = w.weights.join(F.broadcast(best.select("username")), "username", "left_semi") \
        .unionByName(w.weights.where(F.col("is_target")))
    parts = term_contributions(chosen, "username").where(F.col("contribution") > 0)
    ranked = top_k_per_group(parts, ["username"], [F.desc("contribution"), F.asc("term")], n_terms,
                             rank_col="term_rank")
    return ranked.select("username", F.col("term_rank").cast("int"), "term", "contribution")


def _ranking(spark: SparkSession, tables_dir: str, target_id: int = 1) -> DataFrame:
    w = qa_weights(spark, tables_dir, target_id=target_id)
    return rank_authors(w.weights)


def qa_shortlist_sites(spark: SparkSession, tables_dir: str, threshold: float = 0.02,
                       target_id: int = 1) -> DataFrame:
    """Authors scoring above ``threshold`` with every site their name appears on and the
    site they are attributed to."""
    directory, _ = _inputs(spark, tables_dir)
    chosen = _ranking(spark, tables_dir, target_id).where(F.col("score") > threshold)
    on_sites = (directory.join(chosen.select(F.col("username").alias("display_name")), "display_name", "left_semi")
                .groupBy(F.col("display_name").alias("username"))
                .agg(F.array_sort(F.collect_set("site")).alias("sites")))
    attributed = attribute_sites(chosen.select("username"), directory).withColumnRenamed("site", "attributed")
    return (chosen.join(on_sites, "username", "left").join(attributed, "username")
            .select("username", "score", "rank",
                    F.coalesce(F.col("sites"), F.array().cast("array<string>")).alias("sites"), "attributed"))


def qa_site_scores_export(spark: SparkSession, tables_dir: str, target_id: int = 1,
                          out_dir: str | None = None, sites: list[str] | None = None) -> DataFrame:
    """The ranking with each author's attributed site, also written as one headerless
    ``username,score,site`` CSV file, best first."""
    out_dir = out_dir or new_output_dir(spark, "qa_site_scores_export")
    directory, _ = _inputs(spark, tables_dir, sites)
    w = qa_weights(spark, tables_dir, target_id=target_id, sites=sites)
    ranking = rank_authors(w.weights)
    with_sites = store(attribute_sites(ranking, directory).select("username", "score", "site", "rank"),
                       f"{out_dir}/ranking")
    write_single_csv(with_sites, f"{out_dir}/ranking_csv", ["rank"], columns=["username", "score", "site"])
    return with_sites


def qa_outreach_links(spark: SparkSession, tables_dir: str, threshold: float = 0.1, target_id: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Authors scoring above ``threshold`` with links to their accounts on the site they are attributed to:
    (username, score, site, user_id, profile_url, message_url).

    Several users of one name on the site get a row each. Both kinds of links are also written as
    text, one per line, under ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "qa_outreach_links")
    users = corpus.with_site(read_table(spark, tables_dir, "qa_users")).where("user_id is not null")
    accounts = users.select("site", F.coalesce("display_name", F.lit("")).alias("username"), "user_id",
                            F.concat(F.lit("https://"), host_of(F.col("source_file"))).alias("_home")).distinct()
    chosen = _ranking(spark, tables_dir, target_id).where(F.col("score") > threshold).select("username", "score")
    page = lambda path: F.concat("_home", F.lit(path), F.col("user_id").cast("string"))
    links = store(attribute_sites(chosen, _inputs(spark, tables_dir)[0]).join(accounts, ["site", "username"])
                  .select("username", "score", "site", "user_id", page("/users/").alias("profile_url"),
                          page("/message/compose/?to=").alias("message_url")), f"{out_dir}/shortlist")
    for column in ("profile_url", "message_url"):
        write_lines(links.orderBy(F.desc("score"), "username", "user_id"), column, f"{out_dir}/{column}s")
    return links


def qa_corpus_profile_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01,
                             accuracy: int = 10000) -> DataFrame:
    """Per site: documents, estimated distinct terms and approximate median and 90th
    percentile of tokens per user document, for sizing the weighting jobs.

    Distinct terms use HyperLogLog++ (relative error ``rsd``); percentiles use Spark's
    approximate percentile with rank error 1/``accuracy``.
    """
    directory, fragments = _inputs(spark, tables_dir)
    folder = new_output_dir(spark, "qa_corpus_profile_approx")
    user_tf = store(qa_user_term_counts(fragments, directory, QA_RULES, folder), f"{folder}/user_term_counts")
    per_doc = user_tf.groupBy("site", "user_id").agg(F.sum("tf").alias("n"))
    with_text = (fragments.where(F.col("user_id").isNotNull() & (F.col("text") != ""))
                 .select("site", "user_id").distinct())
    docs = directory.join(with_text, ["site", "user_id"], "left_semi").select("site", "user_id")
    sizes = docs.join(per_doc, ["site", "user_id"], "left").fillna(0, ["n"])
    lengths = sizes.groupBy("site").agg(
        F.count("*").alias("documents"),
        F.percentile_approx("n", 0.5, accuracy).cast("long").alias("p50_tokens"),
        F.percentile_approx("n", 0.9, accuracy).cast("long").alias("p90_tokens"))
    terms = (user_tf.groupBy("site")
             .agg(F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms")))
    return (lengths.join(terms, "site", "left")
            .select("site", "documents", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
                    "p50_tokens", "p90_tokens"))


def author_neighbors(spark: SparkSession, tables_dir: str, k: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For every Q&A author, the k other authors with the highest TF-IDF cosine above 0
    (weights include the target in the corpus; the target is neither subject nor
    neighbour): (username, rank, neighbor, score)."""
    w = qa_weights(spark, tables_dir)
    return exact_neighbors(w.weights.where(~F.col("is_target")), k=k, block_size=block_size)


def author_neighbors_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every pair of Q&A authors whose writing is more similar than ``threshold``, to find
    several accounts of one person: (name_a, name_b, score), name_a < name_b."""
    w = qa_weights(spark, tables_dir)
    return similar_pairs(w.weights.where(~F.col("is_target")), threshold)


def author_neighbors_approx(spark: SparkSession, tables_dir: str, k: int = 5, n_groups: int = 4,
                            block_size: int = BLOCK_SIZE) -> DataFrame:
    """Like :func:`author_neighbors`, but authors are compared only within ``n_groups`` groups of
    similar authors each, for corpora too large to score every pair."""
    w = qa_weights(spark, tables_dir)
    return approximate_neighbors(w.weights.where(~F.col("is_target")), k=k, n_groups=n_groups, block_size=block_size)


def qa_site_match_summary(spark: SparkSession, tables_dir: str, threshold: float = 0.02,
                          target_id: int = 1) -> DataFrame:
    """How well each site's authors match the target, to choose where to invite from.

    Per attributed site: ranked authors, authors scoring above ``threshold``, best and
    mean score, and the best author (ties to the smaller name).
    """
    directory, _ = _inputs(spark, tables_dir)
    ranking = rank_authors(qa_weights(spark, tables_dir, target_id=target_id).weights)
    sited = attribute_sites(ranking, directory)
    return sited.groupBy("site").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("score") > threshold).alias("above_threshold"),
        F.max("score").alias("best_score"),
        F.avg("score").alias("mean_score"),
        F.min_by("username", F.struct(-F.col("score"), F.col("username"))).alias("best_author"))
