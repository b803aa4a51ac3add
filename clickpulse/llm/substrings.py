"""Exact removal of byte strings that repeat anywhere in a corpus.

Sorting all suffixes of a corpus would move every text a hundred times over. Two
observations keep the exchange near the size of what really repeats:

* Only suffixes that could have a twin matter. In every string of the given
  length one short gram, the one with the smallest hash, is its anchor; equal
  strings have equal anchors, so anchors seen once need no further work.
* Neighbouring strings with one anchor are kept as one stretch of text, sorted
  by what follows from the anchor on.

Each group of documents sorts its stretches and sends them as front-coded runs
(every string without the prefix it shares with the one before). The receiving
task merges the runs with a loser tree that carries common-prefix lengths along,
so known prefixes are never compared again; stretches with one anchor come out next
to each other, and the earliest occurrence of each string in them is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are hashed in pieces of this many bytes; places within a piece fit below the anchor's hash.
PIECE = 1 << 20
PLACE_BITS = np.uint64(21)
FACTOR = 0x9E3779B97F4A7C15
TAGS = "bucket int, part int, once binary"
RUNS = ("bucket int, part int, shared binary, rest binary, sizes binary, before binary, "
        "ids binary, starts binary, removed binary")


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed 64-bit hash of the gram of ``size`` bytes at every position; ``size`` is a power of two."""
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), FACTOR, 1
    while width < size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return values if span == width else np.minimum(values[:len(values) - width + span], values[width - span:])


def stretches(text: bytes, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Where strings of ``length`` bytes share an anchor: (anchor hash, anchor place, first start, end of starts).

    ``text`` holds documents one after another and ``ends`` where each ends; strings do not cross documents.
    """
    found = []
    for base in range(0, len(text) - length + 1, PIECE):
        data = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - base), base)
        hashes = gram_hashes(data, gram) >> PLACE_BITS << PLACE_BITS
        minima = _window_minima(hashes | np.arange(len(hashes), dtype=np.uint64), length - gram + 1)
        within = np.ones(len(minima), bool)
        for end in ends[np.searchsorted(ends, base):np.searchsorted(ends, base + len(minima) + length)] - base:
            within[max(0, end - length + 1):max(0, end)] = False
        first = np.flatnonzero(np.concatenate([[True], (minima[1:] != minima[:-1]) | (within[1:] != within[:-1])]))
        last = np.append(first[1:], len(minima))[within[first]]
        first = first[within[first]]
        place = (minima[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        found.append((minima[first] >> PLACE_BITS, place + base, first + base, last + base))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (
        np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the longest common prefix, comparing from ``known`` on."""
    most = min(len(a), len(b))
    while known < most and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < most and a[known] == b[known]:
        known += 1
    return min(known, most)


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (strings, prefix length shared with the string before).

    Yields (run, index, prefix length shared with the string yielded before). In
    the loser tree each run remembers how much its next string shares with the one
    it lost to: the string that shares more with the last winner is the smaller, and
    only on a tie are characters compared, from the known prefix on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    next_at = [0] * size
    now: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (size - len(runs))
    shared = [0 if s is not None else -1 for s in now]

    def smaller_first(a: int, b: int) -> tuple[int, int]:
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        x, y = now[a], now[b]
        prefix = common_prefix(x, y, shared[a])
        if x[prefix:prefix + 1] <= y[prefix:prefix + 1]:
            shared[b] = prefix
            return a, b
        shared[a] = prefix
        return b, a

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = smaller_first(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while now[best] is not None:
        index = next_at[best]
        yield best, index, shared[best]
        strings, prefixes = runs[best]
        index += 1
        next_at[best] = index
        if index < len(strings):
            now[best], shared[best] = strings[index], prefixes[index]
        else:
            now[best], shared[best] = None, -1
        node = (best + size) >> 1
        while node:
            other = losers[node]
            if shared[best] <= shared[other]:
                best, losers[node] = smaller_first(best, other)
            node >>= 1


def _front_coded(bucket: int, part: int, rows: list[tuple[bytes, bytes, int, int]]) -> tuple:
    """One sorted run of (text from the anchor on, text before it, document, start) as binary columns."""
    rows.sort()
    shared = [0] + [common_prefix(a[0], b[0]) for a, b in zip(rows, rows[1:])]
    rest = b"".join(r[0][s:] for r, s in zip(rows, shared, strict=True))
    sizes = np.array([(len(r[0]), len(r[1])) for r in rows], np.uint16)
    return (bucket, part, np.array(shared, np.uint16).tobytes(), rest, sizes.tobytes(), b"".join(r[1] for r in rows),
            np.array([r[2] for r in rows], np.int64).tobytes(), np.array([r[3] for r in rows], np.int64).tobytes(), b"")


def _decoded(row) -> tuple[list[bytes], list[int], list[bytes], list[int], list[int]]:
    """The strings of a front-coded run, their shared prefix lengths, the texts before them, documents and starts."""
    shared = np.frombuffer(row.shared, np.uint16).tolist()
    sizes = np.frombuffer(row.sizes, np.uint16).reshape(-1, 2).tolist()
    strings, before, last, at, left = [], [], b"", 0, 0
    for prefix, (size, earlier) in zip(shared, sizes, strict=True):
        last = last[:prefix] + row.rest[at:at + size - prefix]
        at += size - prefix
        strings.append(last)
        before.append(row.before[left:left + earlier])
        left += earlier
    return strings, shared, before, np.frombuffer(row.ids, np.int64).tolist(), np.frombuffer(row.starts, np.int64).tolist()


def _repeats(stretch: list[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """The removed spans (part, start, end) among stretches (document, start, part, text) that share an anchor."""
    stretch.sort()
    whole = {s[3] for s in stretch}
    seen: set[bytes] = set()
    for _, start, part, text in stretch:
        if text not in whole:
            yield part, start, start + len(text)
            continue
        whole.discard(text)
        if not seen and not whole:
            continue
        since = None
        for i in range(len(text) - length + 1):
            string = text[i:i + length]
            if string in seen:
                since = i if since is None else since
            else:
                seen.add(string)
                if since is not None:
                    yield part, start + since, start + i - 1 + length
                    since = None
        if since is not None:
            yield part, start + since, start + len(text)


def _documents(group: pd.DataFrame) -> tuple[pd.DataFrame, bytes, np.ndarray]:
    """A group's documents in order, their bytes one after another, and where each ends."""
    group = group.sort_values(["doc_id", "text"], kind="stable")
    texts = [bytes(t) for t in group["text"]]
    return group, b"".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   gram: int = 32, part_bytes: int = 16_000_000) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier is a smaller id, or the same document at an earlier start; overlapping
    occurrences count, and all strings are judged on the input. Returns per document
    ``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes) and ``spans``, the
    maximal removed runs as (``start``, ``end``) in bytes. Null texts count as empty. A null id
    comes before all others; rows with one id are ordered by text. ``gram``, a power of
    two below ``length``, is the anchors' size.

    Documents are dealt by id into parts of about ``part_bytes``, and anchors by hash
    into as many buckets. Within a part equal stretches are sent once.
    """
    no_id = F.lit(-(1 << 63))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), no_id).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def tags_of(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and 32-bit tag of anchors."""
        n = np.uint64(parts)
        return (anchors % n).astype(np.int64), (anchors // n).astype(np.uint32)

    def list_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, text, ends = _documents(group)
        anchors, counts = np.unique(stretches(text, ends, length, gram)[0], return_counts=True)
        bucket, tag = tags_of(anchors)
        order = np.lexsort((tag, counts > 1, bucket))
        bucket, tag, again = bucket[order], tag[order], (counts > 1)[order]
        cuts = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (again[1:] != again[:-1])])) if len(
            bucket) else np.zeros(0, np.int64)
        # Anchors that repeat within the part are known to do so; part -1 says that nobody needs an answer.
        return pd.DataFrame([(int(bucket[a]), -1 if again[a] else key[0], tag[a:z].tobytes())
                             for a, z in zip(cuts, [*cuts[1:], len(bucket)], strict=True)],
                            columns=["bucket", "part", "once"])

    def keep_repeated(group: pd.DataFrame) -> pd.DataFrame:
        sent = [np.frombuffer(t, np.uint32) for t in group["once"]]
        tags, counts = np.unique(np.concatenate(sent), return_counts=True)
        tags = tags[counts > 1]
        answers = [(b, p, t[np.isin(t, tags, assume_unique=False)].tobytes())
                   for b, p, t in zip(group["bucket"], group["part"], sent, strict=True) if p >= 0]
        return pd.DataFrame([a for a in answers if a[2]], columns=["bucket", "part", "once"])

    def sorted_runs(key: tuple, group: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        group, text, ends = _documents(group)
        anchors, place, first, last = stretches(text, ends, length, gram)
        _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        bucket, tag = tags_of(anchors)
        elsewhere = [np.frombuffer(t, np.uint32).astype(np.int64) * parts + b
                     for b, t in zip(repeated["bucket"], repeated["once"], strict=True)]
        known = np.isin(tag.astype(np.int64) * parts + bucket, np.concatenate([np.zeros(0, np.int64), *elsewhere]))
        ids = group["doc_id"].to_numpy()
        wanted = np.flatnonzero((counts[inverse] > 1) | known)
        document = ids[np.searchsorted(ends, first[wanted], "right")] if len(wanted) else ids[:0]
        runs: dict[int, list] = {}
        seen: set[bytes] = set()
        removed = []
        for b, d, p, a, z in zip(bucket[wanted].tolist(), document.tolist(), place[wanted].tolist(),
                                 first[wanted].tolist(), (last[wanted] - 1 + length).tolist(), strict=True):
            stretch = text[a:z]
            if stretch in seen:
                removed.append((a, z))
            else:
                seen.add(stretch)
                runs.setdefault(b, []).append((text[p:z], text[a:p], d, a))
        rows = [_front_coded(b, key[0], r) for b, r in runs.items()]
        if removed:
            rows.append((key[0], key[0], *[b""] * 6, np.array(removed, np.int64).tobytes()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RUNS.split(", ")])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        rows = list(group.itertuples())
        runs = [_decoded(r) for r in rows if r.sizes]
        of = [r.part for r in rows if r.sizes]
        spans: dict[int, list] = {}
        together: list[tuple[int, int, int, bytes]] = []

        def settle() -> None:
            if len(together) > 1:
                for part, start, end in _repeats(together, length):
                    spans.setdefault(part, []).append((start, end))
            together.clear()

        for run, i, shared in merge_runs([(r[0], r[1]) for r in runs]) if runs else ():
            if shared < gram:
                settle()
            strings, _, before, ids, starts = runs[run]
            together.append((ids[i], starts[i], of[run], before[i] + strings[i]))
        settle()
        passed = [(r.part, r.removed) for r in rows if r.removed]
        return pd.DataFrame([*passed, *((p, np.array(s, np.int64).tobytes()) for p, s in spans.items())],
                            columns=["part", "removed"])

    def cut(group: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        group, text, ends = _documents(group)
        gone = np.zeros(len(text), bool)
        for start, end in np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(s, np.int64) for s in spans["removed"]]]
                                         ).reshape(-1, 2).tolist():
            gone[start:end] = True
        data, rows, start = np.frombuffer(text, np.uint8), [], 0
        for doc_id, end in zip(group["doc_id"], ends.tolist(), strict=True):
            here = gone[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], here, [False]]).astype(np.int8))).reshape(-1, 2)
            rows.append((doc_id, end - start, data[start:end][~here].tobytes(),
                         [{"start": a, "end": z} for a, z in edges.tolist()]))
            start = end
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "spans"])

    by_part = texts.groupBy("part")
    repeated = by_part.applyInPandas(list_anchors, TAGS).groupBy("bucket").applyInPandas(keep_repeated, TAGS)
    runs = by_part.cogroup(repeated.groupBy("part")).applyInPandas(sorted_runs, RUNS)
    spans = runs.groupBy("bucket").applyInPandas(merged, "part int, removed binary")
    return (by_part.cogroup(spans.groupBy("part"))
            .applyInPandas(cut, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start:bigint, end:bigint>>")
            .withColumn("doc_id", F.nullif("doc_id", no_id)))
