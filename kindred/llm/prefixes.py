"""The tree of conversation beginnings: which conversations share their first turns.

Conversations lie in rows with a column for each of a few turns, and one ROLLUP over these columns
counts every beginning of every conversation at once. A longer conversation goes on in further
rows, each marked by the beginning that came before it, so a row is never wider than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store

BLOCK = 8           # turns in one row
ROOT = "0" * 32     # the beginning without turns
IDS_TOGETHER = 12   # bits of conv_id; so many ids are joined first when a node's are listed


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation's turns in order, as structs of role and text.

    Turns without a number come first; equal numbers are ordered by role, then text. A null role
    or text becomes empty, repeated rows are turns of their own, and rows without a conv_id
    belong to no conversation. Other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(turn), lambda x, y: _compare(x, y)).alias("_t"))
            .select("conv_id", F.transform("_t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _compare(x: Column, y: Column) -> Column:
    """-1, 0 or 1: turn number (null first), then role, then text."""
    low = -(2**63)  # no turn has this number
    steps = [(F.coalesce(x["turn"].cast("long"), F.lit(low)), F.coalesce(y["turn"].cast("long"), F.lit(low))),
             (x["role"], y["role"]), (x["text"], y["text"])]
    result = F.lit(0)
    for a, b in reversed(steps):
        result = F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(result)
    return result


def _extend(start: Column, turns: Column) -> Column:
    """The name of a beginning: that of the one it continues, and what its turns hold."""
    return F.when(F.size(turns) == 0, start).otherwise(
        F.md5(F.concat(start, F.array_join(F.transform(turns, lambda t: t["id"]), ""))))


def turn_blocks(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows of at most ``block`` turns: (conv_id, n_turns, depth, start, end, t1, t2, ...).

    A turn is a struct of its content's hash and its text's length. ``depth`` counts the turns
    before the row, ``start`` names the beginning that they make and ``end`` the one that the
    row completes. A conversation without turns has one row.
    """
    content = lambda t: F.struct(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"])).alias("id"),
                                 F.char_length(t["text"]).cast("long").alias("chars"))
    known = conversations.select("conv_id", F.size("turns").alias("n_turns"), F.transform("turns", content).alias("_t"))
    starts = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.col("n_turns") - 1, F.lit(0)) / block).cast("int")),
                         lambda i: F.slice("_t", i * block + 1, F.lit(block)))
    # Each block is named by the one before it; the last name of the list so far is that one.
    chain = F.aggregate("_blocks", F.array(F.lit(ROOT)),
                        lambda names, turns: F.concat(names, F.array(_extend(F.element_at(names, -1), turns))))
    rows = (known.withColumn("_blocks", starts).withColumn("_names", chain)
            .select("conv_id", "n_turns", "_names", F.posexplode("_blocks").alias("_i", "_turns")))
    return rows.select("conv_id", "n_turns", (F.col("_i") * block).alias("depth"), F.get("_names", F.col("_i")).alias("start"),
                       F.get("_names", F.col("_i") + 1).alias("end"),
                       *[F.get("_turns", F.lit(i)).alias(f"t{i + 1}") for i in range(block)])


def _roll_up(blocks: DataFrame, sums: str, block: int) -> DataFrame:
    """``sums`` for every beginning: (node, parent, depth, chars, ...); parent is null for the root."""
    columns = ", ".join(f"t{i + 1}" for i in range(block))
    rolled = blocks.sparkSession.sql(
        f"SELECT start, depth AS _before, {columns}, {block} - bit_count(grouping_id()) AS _n, {sums} "
        f"FROM {{rows}} GROUP BY start, depth, ROLLUP({columns})", rows=blocks)
    turns = F.array(*[F.col(f"t{i + 1}") for i in range(block)])
    last = F.get(turns, F.col("_n") - 1)
    # Rows that ended earlier have no turn at this level; a later block's start is an earlier block's end.
    real = rolled.where(F.when(F.col("_n") == 0, F.col("_before") == 0).otherwise(last.isNotNull()))
    parent = F.when(F.col("_n") > 0, _extend(F.col("start"), F.slice(turns, F.lit(1), F.greatest(F.col("_n") - 1, F.lit(0)))))
    return real.select(_extend(F.col("start"), F.slice(turns, F.lit(1), F.col("_n"))).alias("node"), parent.alias("parent"),
                       (F.col("_before") + F.col("_n")).cast("long").alias("depth"),
                       F.coalesce(last["chars"], F.lit(0)).alias("chars"),
                       *[c for c in rolled.columns if c not in ("start", "_before", "_n", *columns.split(", "))])


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of ``conversations`` (conv_id, turns: array of role and text).

    Returns its nodes, one for each distinct sequence of first turns:

    * node, parent: names of the beginning and of the one a turn shorter (root: null)
    * conv_id, parent_conv_id: the smallest conversation that begins so, and that of the parent
    * depth, n_convs: turns, and conversations that begin so
    * n_children, n_leaves: beginnings one turn longer, and those below (or here) that none continues
    * saved_tokens: over this node and all below, characters of the last text times its repetitions

    and where each conversation ends: (conv_id, node). A conversation without turns ends at the
    root; equal conversations end at one node; without conversations there is no node.

    Sums over all that lies below a node need no walk through the tree: each node belongs to its
    smallest conversation, which thus owns the end of its own path. What a conversation owns is
    summed once and rolled up over the beginnings again; only the node's own conversation has
    shares above the node, which a running sum along its path leaves out.
    """
    out = new_output_dir(conversations.sparkSession, "prefix_trie")
    blocks = store(turn_blocks(conversations, block), f"{out}/blocks")
    counted = _roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS _longest", block)
    nodes = store(counted.withColumn("_saved", (F.col("n_convs") - 1) * F.col("chars")), f"{out}/nodes")

    owned = nodes.groupBy(F.col("conv_id").alias("_owner")).agg(
        F.sum("_saved").alias("_all"), F.max((F.col("_longest") == F.col("depth")).cast("long")).alias("_leaf"))
    owners = blocks.join(owned, F.col("conv_id") == F.col("_owner"))
    below = _roll_up(owners, "sum(_all) AS _below, sum(_leaf) AS n_leaves", block).select("node", "_below", "n_leaves")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    path_above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    tree = (nodes.withColumn("_above", F.coalesce(F.sum("_saved").over(path_above), F.lit(0)))
            .join(below, "node").join(children, "node", "left").join(parents, "parent", "left")
            .select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    (F.col("_below") - F.col("_above")).alias("saved_tokens")))
    last = blocks.where(F.col("n_turns") <= F.col("depth") + block)
    return tree, last.select("conv_id", F.col("end").alias("node"))


def list_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids, ascending and joined by commas, that end at each node.

    Ids are first joined in ranges of a fixed width, in parallel, so that a node where very many
    conversations end only gathers one string a range.
    """
    ranges = (ends.groupBy("node", F.shiftright("conv_id", IDS_TOGETHER).alias("_range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("_ids")))
    return ranges.groupBy("node").agg(
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_range", "_ids"))), lambda r: r["_ids"]), ","), 256)
        .alias("ends_sha256"))


def trie_digests(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    tree, ends = prefix_trie(conversations, block)
    return (tree.join(list_ends(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
