"""Near-duplicate groups by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most ``d`` bits agree on at
least ``8 - d`` byte positions, and on at least ``4 - d`` of the four pairs of
neighbouring positions. The posting lists of an inverted index are keyed by the bytes of so
many pairs, so two such fingerprints meet in a list. There the byte positions that
each pair of fingerprints shares are tallied; those that reach the guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.session import cut_lineage

# The bits of every byte value, most significant first, and the place of each byte position in one table of counts.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
POSITION_OFFSETS = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, unsigned.

    ASCII letters are lower-cased and words split at ASCII white space. Each
    shingle, repeats included, is hashed with XXH64 (seed 42); a bit is set if
    more than half of the hashes have it. A text shorter than one shingle counts
    as one; a null text or one without words gives 0.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int.from_bytes(xxh64_digest(b" ".join(words), 42), "big")
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:i + n] for i in range(shingle_words)), strict=True))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), np.uint8)
    places = hashes.reshape(n, 8) + POSITION_OFFSETS
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """One row (``doc_id``, ``fp``) per document; ``fp`` holds the fingerprint's bits in a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.fromiter((fingerprint(t, shingle_words) for t in b["text"]), np.uint64, len(b))
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fps.view(np.int64)})

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, "doc_id bigint, fp bigint"))


def _verified_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of one posting list that keep its groups within the distance connected.

    Each value is compared with all others one at a time: the positional bytes they
    share are counted, and only values that share enough are compared by bits. A value already
    in the group of the current one needs no further link, so there are fewer links than values.
    """
    left = np.ones(len(values), bool)
    a, b = [], []
    for start in range(len(values)):
        if not left[start]:
            continue
        left[start] = False
        reached = [start]
        while reached:
            i = reached.pop()
            rest = np.flatnonzero(left)
            apart = values[rest] ^ values[i]
            enough = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8), axis=1) <= max_distance
            near = rest[enough][np.bitwise_count(apart[enough]) <= max_distance]
            left[near] = False
            reached.extend(near.tolist())
            a.extend([i] * len(near))
            b.extend(near.tolist())
    return values[a], values[b]


def _postings(fps: DataFrame, parts: int, free: int) -> DataFrame:
    """Rows (``fp``, ``choice``, ``key``): each fingerprint under every choice of all but ``free`` of its equal ``parts``."""
    bits = 64 // parts
    masks = [sum((1 << bits) - 1 << bits * i for i in range(parts) if i not in left_out)
             for left_out in combinations(range(parts), free)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    return fps.select("fp", F.explode(keys).alias("k")).select("fp", "k.choice", "k.key")


def similar_fingerprints(fps: DataFrame, max_distance: int = 2, longest_list: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of one another.

    ``fps`` has one distinct fingerprint per row in ``fp``. Fingerprints of a posting
    list with more than ``longest_list`` entries are listed by single bytes instead: such a list fixes all but
    ``max_distance`` bytes, so it holds at most ``256 ** max_distance`` fingerprints however many documents there are.
    """
    by_pairs = _postings(fps, 4, min(max_distance, 4))
    long_lists = cut_lineage(by_pairs.groupBy("choice", "key").count().where(F.col("count") > longest_list)
                             .select("choice", "key"))
    crowded = by_pairs.join(long_lists, ["choice", "key"], "left_semi").select("fp").distinct()
    by_bytes = _postings(crowded, 8, max_distance).withColumn("choice", -1 - F.col("choice"))
    postings = (by_pairs.join(long_lists, ["choice", "key"], "left_anti").select("fp", "choice", "key").union(by_bytes)
                .groupBy("choice", "key").agg(F.collect_list("fp").alias("fps"))
                .where(F.size("fps") > 1).select("fps"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [_verified_links(np.asarray(v, np.int64).view(np.uint64), max_distance) for v in batch["fps"]]
            if pairs:
                yield pd.DataFrame({"a": np.concatenate([p[0] for p in pairs]).view(np.int64),
                                    "b": np.concatenate([p[1] for p in pairs]).view(np.int64)}).drop_duplicates()

    return postings.mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns one row (``doc_id``, ``fp``, ``component_id``) per input row;
    ``component_id`` is the smallest id of the group. Equal texts share a
    fingerprint and are compared once. Empty and null texts have fingerprint 0
    and form a group like any other. Rows with a null id keep a row; they count
    as members but never give a group its name, which is null if no member has an
    id. Other columns of ``docs`` are not read.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    groups = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(similar_fingerprints(groups.select("fp"), max_distance))
    named = groups.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(names, "fp").select("doc_id", "fp", "component_id")
