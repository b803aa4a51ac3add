"""Toxic passages as maximum-scoring segments of word log-odds.

Training compares how many toxic and how many clean documents hold each word and
word beginning, as log-odds with an informative Dirichlet prior (the counts of
both classes together). Words that clearly lean to toxic documents score their
log-odds, all others a small loss, so a passage dense in such words is a segment
with a high sum. One linear scan finds every maximal segment; the extreme-value
law for such sums says how surprising it is in a text of that length.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
PASSAGES = "array<struct<start:int, end:int, score:double, expected:double>>"


def word_forms(word: str, shortest: int = 4, longest: int = 6) -> list[str]:
    """A word and its beginnings, longest first; beginnings end in ``*``."""
    return [word, *(word[:k] + "*" for k in range(min(longest, len(word)), shortest - 1, -1))]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the parameters of the extreme-value law, and the map from evidence to probability."""

    scores: dict[str, float]
    loss: float
    rate: float
    start_rate: float
    slope: float = 1.0
    intercept: float = 0.0

    def segments(self, words: list[str], known: dict[str, float]) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments (first word, word after the last, score) of a text.

        ``known`` keeps the score of words seen before. A segment can neither be
        extended nor split to a higher sum.
        """
        for w in set(words).difference(known):
            known[w] = next((self.scores[f] for f in word_forms(w) if f in self.scores), 0.0)
        gains = np.fromiter(map(known.__getitem__, words), float, len(words))
        found: list[tuple[int, int, float, float]] = []
        gained = 0.0
        for i in np.flatnonzero(gains).tolist():
            low = gained - self.loss * i
            gained += float(gains[i])
            start, high = i, gained - self.loss * (i + 1)
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= low:
                    j -= 1
                if j < 0 or found[j][3] >= high:
                    break
                start, low = found[j][0], found[j][2]
                del found[j:]
            found.append((start, i + 1, low, high))
        return [(a, b, high - low) for a, b, low, high in found]

    def expected(self, score: float, words: int) -> float:
        """Expected number of segments with at least this score in a clean text of so many words."""
        return math.exp(-self.surprise(score, words))

    def surprise(self, score: float, words: int) -> float:
        """How far a score lies beyond what a clean text of so many words would show once, in nats."""
        return self.rate * score - math.log(self.start_rate * words)

    def evidence(self, segments: list[tuple[int, int, float]], words: int) -> float:
        """The surprise of all segments together."""
        return sum(max(0.0, self.surprise(s, words)) for _, _, s in segments)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * evidence))))


def sketch(text: str, size: int = 64) -> np.ndarray:
    """The smallest hashes of a text's runs of three words, under ``size`` hash functions.

    The share of equal entries of two sketches estimates the share of runs that their texts have in common.
    """
    words = WORDS.findall(text.lower())
    code = {w: zlib.crc32(w.encode("utf-8", "replace")) for w in set(words)}
    x = np.fromiter((code[w] for w in [*words, *words[:2]]), np.uint64) if len(words) > 2 else np.array(
        [zlib.crc32(" ".join(words).encode("utf-8", "replace"))] * 3, np.uint64)
    runs = x[:-2] * np.uint64(0x9E3779B97F4A7C15) + x[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + x[2:] * np.uint64(0x165667B19E3779F9)
    runs ^= runs >> np.uint64(29)
    factors = np.random.default_rng(1).integers(1, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(size, 2**32 - 1, np.uint64)
    for i in range(0, len(runs), 4096):
        least = np.minimum(least, ((runs[i:i + 4096, None] * factors) >> np.uint64(32)).min(0))
    return least.astype(np.uint32)


def near_copies(sketches: np.ndarray, rows: int = 4, least_equal: float = 0.4) -> np.ndarray:
    """For each text, whether it is a near-copy of an earlier one, directly or through others."""
    leader = list(range(len(sketches)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for at in range(0, sketches.shape[1], rows):
        first: dict[bytes, int] = {}
        for i, band in enumerate(np.ascontiguousarray(sketches[:, at:at + rows])):
            j = first.setdefault(band.tobytes(), i)
            a, b = find(i), find(j)
            if a != b and (sketches[i] == sketches[j]).mean() >= least_equal:
                leader[max(a, b)] = min(a, b)
    return np.array([find(i) != i for i in range(len(leader))], bool)


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One text of each group of near-copies with the same label. The sample's bound also bounds what is gathered here."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"h": b["h"], "toxic": b["toxic"], "sketch": [sketch(t).tobytes() for t in b["text"]]})

    rows = sample.mapInPandas(run, "h bigint, toxic int, sketch binary").toPandas().sort_values("h")
    copies: list[int] = []
    for _, group in rows.groupby("toxic"):
        sketches = np.frombuffer(b"".join(map(bytes, group["sketch"])), np.uint32).reshape(len(group), -1)
        copies += group["h"][near_copies(sketches)].tolist()
    if not copies:
        return sample
    return sample.join(F.broadcast(sample.sparkSession.createDataFrame(pd.DataFrame({"h": copies}), "h bigint")), "h", "left_anti")


def _form_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and clean documents of the sample hold each word form."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(b["text"], b["toxic"], strict=True):
                counts[toxic].update({f for w in set(WORDS.findall(text.lower())) for f in word_forms(w)})
            forms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"form": forms, "clean": [counts[0][f] for f in forms],
                                "toxic": [counts[1][f] for f in forms]})

    return (sample.mapInPandas(run, "form string, clean bigint, toxic bigint")
            .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _settings(sample: DataFrame, forms: set[str]) -> DataFrame:
    """For each form, between how many different pairs of words it stands in the sample's toxic documents.

    A word of a passage that many documents quote always stands in the same place.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = set()
            for text in b["text"]:
                words = ["", *WORDS.findall(text.lower()), ""]
                hits = {w: h for w in set(words) if (h := [f for f in word_forms(w) if f in forms])}
                found |= {(f, words[i - 1] + " " + words[i + 1]) for i, w in enumerate(words) if w in hits for f in hits[w]}
            yield pd.DataFrame(list(found), columns=["form", "between"])

    return (sample.where("toxic = 1").mapInPandas(run, "form string, between string")
            .groupBy("form").agg(F.count_distinct("between").alias("settings")))


def _solve_rate(scores: np.ndarray, shares: np.ndarray, loss: float) -> float:
    """The positive rate at which the expected exponential of a clean word's score is 1."""
    low, high = 0.0, 1.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (1 - shares.sum()) * math.exp(-rate * loss) + float(shares @ np.exp(rate * (scores - loss)))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 1e-3)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, prior_documents: float = 100.0,
        least_z: float = 4.0, loss: float = 0.2) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_rows`` labelled ids are used, chosen by hash; null texts and
    labels are skipped, and an id with several labels is toxic if one of them says so.
    Equal texts count once, and so do near-copies with the same label. Words that
    stand in fewer than three settings do not count.
    ``prior_documents`` is the weight of the prior and ``least_z`` the least standard
    score at which a word form leans to toxic documents. Without toxic or without
    clean rows nothing scores.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample is small by its bound, so the documents' texts are not shuffled to find it.
    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(F.xxhash64("text").alias("h")).agg(F.max_by("text", "doc_id").alias("text"),
                                                        F.max("toxic").alias("toxic")).persist())
    sample = _without_near_copies(texts)
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean_n, toxic_n = size.get(0, 0), size.get(1, 0)
    if not clean_n or not toxic_n:
        texts.unpersist()
        return ToxicityModel({}, loss, 1.0, 1e-9, intercept=-20.0 if not toxic_n else 0.0)
    prior = (F.col("clean") + F.col("toxic")) * (prior_documents / (clean_n + toxic_n))
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = (F.log(in_toxic / (toxic_n + prior_documents - in_toxic + 1))
            - F.log(in_clean / (clean_n + prior_documents - in_clean + 1)))
    leaning = (_form_counts(sample).where("toxic >= 3").withColumn("odds", odds)
               .where((F.col("odds") > 1) & (F.col("odds") / F.sqrt(1 / in_toxic + 1 / in_clean) >= least_z))
               .select("form", "toxic", "odds", (in_clean / (clean_n + prior_documents)).alias("share")).toPandas())
    settings = _settings(sample, set(leaning["form"])).toPandas()
    leaning = leaning.merge(settings, "left", "form")
    leaning = leaning[leaning["settings"].fillna(0) >= 3]
    scores = dict(zip(leaning["form"], leaning["odds"], strict=True))
    # A form already covered by a scoring shorter beginning adds nothing to how often clean words score.
    covered = [any(f in scores for f in word_forms(w.rstrip("*"))[1:] if f != w) for w in leaning["form"]]
    own = leaning[~np.array(covered, bool)] if len(leaning) else leaning
    words_each = sample.agg(F.avg(F.size(F.split("text", r"\s+")))).first()[0]
    shares = own["share"].to_numpy(float) / max(1.0, words_each)
    model = ToxicityModel(scores, loss, _solve_rate(own["odds"].to_numpy(float), shares, loss),
                          max(1e-9, float(shares.sum())))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for b in batches:
            words = [WORDS.findall(t.lower()) for t in b["text"]]
            yield pd.DataFrame({"x": [model.evidence(model.segments(w, known), len(w)) for w in words],
                                "toxic": b["toxic"]})

    known = sample.mapInPandas(evidence, "x double, toxic int").toPandas()
    texts.unpersist()
    return ToxicityModel(scores, loss, model.rate, model.start_rate,
                         *_logistic(known["x"].to_numpy(float), known["toxic"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-feature logistic regression, lightly regularized, by Newton steps."""
    design = np.stack([np.minimum(x, 50.0), np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 0.1 * w
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def scorer(model: ToxicityModel, most_expected: float = 0.01) -> Callable[[Column | str], Column]:
    """A column function from a text to its ``toxicity`` and its toxic ``passages``.

    ``toxicity`` is the probability that a reader marks the whole text toxic.
    ``passages`` lists the significant segments with their character offsets: those
    a clean text of the same length shows fewer than ``most_expected`` times. A
    null text counts as empty; it has no passage and the lowest probability.
    """
    def one(text: str, known: dict[str, float]) -> tuple[float, list[dict]]:
        words = WORDS.findall(text.lower())
        found = model.segments(words, known)
        passages = []
        if found:
            # Lower-casing can split a word in rare scripts, so places are kept within the text's own words.
            spans = [m.span() for m in WORDS.finditer(text)]
            last = len(spans) - 1
            for first, end, gained in found:
                expected = model.expected(gained, len(words))
                if expected < most_expected:
                    passages.append({"start": spans[min(first, last)][0], "end": spans[min(end - 1, last)][1],
                                     "score": gained, "expected": expected})
        return model.probability(model.evidence(found, len(words))), passages

    @F.pandas_udf(f"toxicity double, passages {PASSAGES}")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > 1_000_000:
                known.clear()
            rows = [one(t or "", known) for t in texts]
            yield pd.DataFrame({"toxicity": [r[0] for r in rows], "passages": [r[1] for r in rows]})

    return scored
