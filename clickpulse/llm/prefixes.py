"""Which beginnings conversations share, as a tree of weighted prefixes.

Serving or training on conversations that start alike can reuse the work for the
common part. Each node of the tree is one distinct sequence of first turns; the
tree tells how many conversations pass through it and how many words are saved
where they share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# An end list is joined in blocks of ids that agree in all but these low bits.
BLOCK_BITS = 12


def _path(turns: Column) -> Column:
    """The nodes from the root to the last turn: ``key``, a digest of all turns so far, and ``words``, their number so far."""
    def step(path: Column, turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        last = F.element_at(path, -1)
        key = F.left(F.sha2(F.concat(last["key"], F.char_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32))
        words = last["words"] + F.regexp_count(text, F.lit(WORD))
        return F.concat(path, F.array(F.struct(key.alias("key"), words.cast("bigint").alias("words"))))

    root = F.array(F.struct(F.lit("").alias("key"), F.lit(0).cast("bigint").alias("words")))
    return F.aggregate(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), root, step)


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each sequence's ids, ascending and joined by commas.

    Blocks of ids are joined side by side first. The digest then reads them one
    after another, so that no task ever holds the whole list of a frequent sequence.
    """
    blocks = (ends.where(F.col("conv_id").isNotNull()).groupBy("sequence", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, sha256()
        for b in batches:
            done = []
            for sequence, ids in zip(b["sequence"], b["ids"], strict=True):
                if sequence == current:
                    digest.update(b",")
                else:
                    done.append((current, digest.hexdigest()))
                    current, digest = sequence, sha256()
                digest.update(ids.encode())
            yield pd.DataFrame([d for d in done if d[0] is not None], columns=["sequence", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["sequence", "ends_sha256"])

    return (blocks.repartition("sequence").sortWithinPartitions("sequence", "block").select("sequence", "ids")
            .mapInPandas(run, "sequence string, ends_sha256 string"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (``conv_id``, ``turns`` as an array of ``role`` and ``text``).

    Columns: ``conv_id``, the smallest id among the conversations that start with
    the sequence, its members; ``depth``, its turns, 0 for the root that all share;
    ``parent_conv_id``, the ``conv_id`` of the sequence without its last turn;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless sequences
    among it and those that continue it; ``saved_tokens``, the words that need not
    be repeated in it and those that continue it: each one's last turn counts once
    for every member but the first; ``ends_sha256``, a digest of the ids of members
    that end there.

    Null roles and texts count as empty, null ``turns`` as none. Repeated rows are
    members each. A null id is no smallest id beside others and in no digest.
    Without conversations there is no root. Other columns are not used.
    """
    paths = conversations.select("conv_id", _path(F.col("turns")).alias("path")).withColumn("sequence", F.element_at("path", -1)["key"])
    paths = cut_lineage(paths)
    sequences = cut_lineage(paths.groupBy("sequence").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path")))
    steps = sequences.select("sequence", "n", "conv_id", "path", F.element_at("path", -1)["words"].alias("total"),
                             F.posexplode("path").alias("depth", "node"))
    before = F.get("path", F.greatest(F.col("depth") - 1, F.lit(0)))["words"]
    steps = steps.select("sequence", "n", "conv_id", "depth", F.col("node.key").alias("key"),
                         (F.col("total") - before).alias("following"), (F.col("node.words") - before).alias("words"))

    # A sequence that another one continues is no leaf; every node lies on the way to some leaf.
    continued = steps.where(F.col("key") != F.col("sequence")).select(F.col("key").alias("sequence")).distinct()
    leaf_steps = steps.join(continued, "sequence", "left_anti").select(F.col("sequence").alias("leaf"), "depth", "key", "words")
    weights = steps.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
                                       F.sum(F.col("n") * F.col("following")).alias("spoken"))
    owners = leaf_steps.groupBy("key").agg(F.min("leaf").alias("owner"), F.count("*").alias("n_leaves"))

    # Written out, so that the join below can split the way of a beginning that most conversations share.
    shared = cut_lineage(weights.join(owners, "key"))
    # Counting a node only on the way to its first leaf counts it once.
    way = Window.partitionBy("leaf").orderBy("depth")
    owned = F.col("owner") == F.col("leaf")
    ways = (leaf_steps.join(shared, "key").select(
        "key", "depth", "conv_id", "n_convs", "n_leaves", "spoken", F.lag("conv_id").over(way).alias("parent_conv_id"),
        F.coalesce(F.lead(owned.cast("int")).over(way), F.lit(0)).alias("child"),
        F.sum(F.when(owned, F.col("words")).otherwise(0)).over(way.rowsBetween(0, Window.unboundedFollowing)).alias("distinct_words")))
    same = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_leaves", "spoken"]
    nodes = ways.groupBy("key").agg(*[F.max(c).alias(c) for c in same], F.sum("child").alias("n_children"),
                                    F.sum("distinct_words").alias("distinct_words"))
    ends = _end_digests(paths.select("sequence", "conv_id")).withColumnRenamed("sequence", "key")
    return nodes.join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("spoken") - F.col("distinct_words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
