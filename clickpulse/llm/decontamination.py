"""Benchmark passages in documents, exact or with a few edits.

By the q-gram lemma, a passage of ``m`` characters with at most ``e`` edits
shares at least ``m + 1 - q * (e + 1)`` character q-grams with its source, all of
them within ``e`` diagonals. Shared q-grams are counted in overlapping diagonal
bands; only regions that reach the bound are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage

GAPS = re.compile(r"[\W_]+")
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
# How many index entries are counted, and how many cells are aligned, at once. Larger work is split, never left out.
COUNTED_ENTRIES = 1 << 21
ALIGNED_CELLS = 1 << 18
NO_CHARACTER = np.uint32(0xFFFFFFFF)
MATCHES = "doc_id bigint, item_id bigint, edits int, passage string"


def normalize(text: str) -> str:
    """Lower-case words joined by single blanks."""
    return GAPS.sub(" ", text.lower()).strip()


def code_points(text: str) -> np.ndarray:
    """The text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def qgram_hashes(text: str, q: int) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position."""
    chars = code_points(text).astype(np.uint64)
    n = len(chars) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(n, np.uint64)
    for i in range(q):
        hashes = (hashes ^ chars[i:i + n]) * HASH_STEP
        hashes ^= hashes >> np.uint64(29)
    return hashes


def fewest_edits(text: np.ndarray, starts: np.ndarray, items: np.ndarray, begins: np.ndarray, lengths: np.ndarray,
                 most: np.ndarray) -> np.ndarray:
    """The fewest edits that turn each item into some part of the text near its start; more than ``most`` where it takes more.

    Text and items are code points; item ``k`` lies at ``begins[k]`` of ``items``. It is aligned
    within ``2 * (most[k] + 1)`` diagonals from ``starts[k]`` on. All items advance together, one
    character a step, and leave as soon as every diagonal takes too many edits.
    """
    best = most + 1
    widths = 2 * best
    order = np.argsort(-widths, kind="stable")
    at = 0
    while at < len(order):
        part = order[at:at + max(1, ALIGNED_CELLS // int(widths[order[at]]))]
        at += len(part)
        width = int(widths[part[0]])
        # Characters beyond the text's ends match nothing, which never costs less than leaving them out.
        low, high = int(starts[part].min()), int((starts[part] + lengths[part]).max()) + width
        inner = text[max(0, low):max(0, high)]
        region = np.full(high - low, NO_CHARACTER, np.uint32)
        region[max(0, -low):max(0, -low) + len(inner)] = inner
        stretches = np.lib.stride_tricks.sliding_window_view(region, width)
        steps = np.arange(width, dtype=np.int32)
        costs = np.zeros((len(part), width + 1), np.int32)
        costs[:, width] = 1 << 20
        place, char, left, limit = starts[part] - low, begins[part], lengths[part], most[part]
        while len(part):
            new = np.minimum(costs[:, :-1] + (stretches[place] != items[char][:, None]), costs[:, 1:] + 1)
            # An insertion costs one a diagonal, so the best way along the row is a running minimum.
            costs[:, :-1] = np.minimum.accumulate(new - steps, axis=1) + steps
            place, char, left = place + 1, char + 1, left - 1
            least = costs.min(axis=1)
            best[part[left == 0]] = np.minimum(least, limit + 1)[left == 0]
            stay = (left > 0) & (least <= limit)
            if not stay.all():
                part, costs, place, char, left, limit = (x[stay] for x in (part, costs, place, char, left, limit))
    return best


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], q: int, edit_rate: float) -> None:
        self.q = q
        texts = [(i, normalize(t or "")) for i, t in items]
        self.items = [(i, t) for i, t in texts if t]
        # So many edits that the bound still asks for a shared q-gram; items shorter than one must match exactly.
        self.edits = np.array([max(0, min(int(edit_rate * len(t)), len(t) // q - 1)) for _, t in self.items], np.int64)
        lengths = np.array([len(t) for _, t in self.items], np.int64)
        self.bound = np.maximum(1, lengths + 1 - q * (self.edits + 1))
        self.short = [k for k, (_, t) in enumerate(self.items) if len(t) < q]
        self.chars = code_points("".join(t for _, t in self.items))
        self.lengths, self.begins = lengths, np.cumsum(lengths) - lengths
        grams = [qgram_hashes(t, q) for _, t in self.items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        self.longest = int(lengths.max(initial=0))
        self.reach = self.longest + int(self.edits.max(initial=0))

    def _bands(self, at: np.ndarray, first: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Items and diagonal bands, as one number each, that share enough q-grams with the text.

        ``at`` holds the places of shared q-grams in the text, ``first`` and ``times`` their
        entries in the index. Long stretches are counted in halves that overlap by the longest passage.
        """
        if not len(at) or times.sum() < self.bound.min():
            return np.zeros(0, np.int64)
        if times.sum() > COUNTED_ENTRIES and at[-1] - at[0] > 4 * self.reach:
            middle = (at[0] + at[-1]) // 2
            halves = slice(0, np.searchsorted(at, middle + self.reach)), slice(np.searchsorted(at, middle), None)
            return np.union1d(*(self._bands(at[h], first[h], times[h]) for h in halves))
        entry = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        item = self.item[entry]
        # Bands are two steps wide and start every step, so any run of ``edits`` diagonals lies within one.
        band = (np.repeat(at, times) - self.place[entry] + self.longest) // (self.edits[item] + 1) + 1
        keys, shared = np.unique(item << 40 | band, return_counts=True)
        # A band counts its own step and the next one, also where only the next one shares q-grams.
        bound = self.bound[keys >> 40]
        joined = np.diff(keys) == 1
        alone = keys[(shared >= bound) & ~np.append(False, joined)] - 1
        shared[:-1] += np.where(joined, shared[1:], 0)
        return np.concatenate([keys[shared >= bound], alone])

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Items (item id, edits, region of the normalized text) with a passage in a text."""
        text = normalize(text)
        found = {k: (0, self.items[k][1]) for k in self.short if f" {self.items[k][1]} " in f" {text} "}
        hashes = qgram_hashes(text, self.q)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, hashes[at])
        times = np.searchsorted(self.hashes, hashes[at], "right") - first
        shared = times > 0
        keys = self._bands(at[shared], first[shared], times[shared])
        k = keys >> 40
        most = self.edits[k]
        starts = ((keys & (1 << 40) - 1) - 1) * (most + 1) - self.longest
        ends = starts + self.lengths[k] + 2 * (most + 1)
        regions = [text[a:z] for a, z in zip(np.maximum(starts, 0).tolist(), np.maximum(ends, 0).tolist(), strict=True)]
        found |= {i: (0, region) for i, region in zip(k.tolist(), regions, strict=True) if self.items[i][1] in region}
        edited = np.flatnonzero([i not in found for i in k.tolist()])
        if len(edited):
            k, most = k[edited], most[edited]
            edits = fewest_edits(code_points(text), starts[edited], self.chars, self.begins[k], self.lengths[k], most)
            for j in np.flatnonzero(edits <= most).tolist():
                i, e = int(k[j]), int(edits[j])
                if i not in found or e < found[i][0]:
                    found[i] = (e, regions[edited[j]])
        return [(self.items[k][0], *f) for k, f in found.items()]


def _blocks(benchmark: DataFrame, q: int, edit_rate: float, block_chars: int) -> Iterator[tuple[PassageIndex, bool]]:
    """The indexes of the benchmark's blocks, one after another, and whether there are several."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        yield PassageIndex([(r["item_id"], r["text"]) for r in part], q, edit_rate), blocks > 1


def find_passages(docs: DataFrame, benchmark: DataFrame, q: int = 10, edit_rate: float = 0.08,
                  block_chars: int = 8_000_000) -> DataFrame:
    """Benchmark items that whole documents contain, one row (``doc_id``, ``item_id``, ``edits``, ``passage``) each.

    Texts are compared as lower-case words, so case, punctuation and line breaks
    make no difference. An item counts as contained if at most ``edit_rate`` of
    its characters are edited; ``passage`` is the region where it was found. Items
    shorter than ``q`` must appear as whole words. Null and empty texts and items match
    nothing; repeated rows repeat their matches once per row of ``docs``.

    The benchmark is read in blocks of about ``block_chars`` characters. Each
    block passes over all documents, and its matches are written before the next is read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("text <> ''")

    def search(index: PassageIndex):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                found = [(d, *f) for d, t in zip(b["doc_id"], b["text"], strict=True) for f in index.find(t)]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "edits", "passage"])
        return run

    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index, several in _blocks(benchmark, q, edit_rate, block_chars):
        matches = rows.mapInPandas(search(index), MATCHES)
        found = found.union(cut_lineage(matches)) if several else matches
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, q: int = 10, edit_rate: float = 0.08,
                     block_chars: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, as ``find_passages`` finds them.

    Each row is judged by itself, so ids don't matter and nothing is shuffled. Rows
    with a null or empty text stay. With several blocks, the rows that one leaves are written before the next is read.
    """
    def clean(index: PassageIndex):
        def run(texts: pd.Series) -> pd.Series:
            return pd.Series([not t or not index.find(t) for t in texts], dtype=bool)
        return F.pandas_udf(run, "boolean")

    for index, several in _blocks(benchmark, q, edit_rate, block_chars):
        docs = docs.where(clean(index)(docs["text"]))
        docs = cut_lineage(docs) if several else docs
    return docs
