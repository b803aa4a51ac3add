"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its letter sequences of length 1 to
``MAX_GRAM`` (words are padded with a blank), hashed into a fixed table. The
table and the classifier are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_GRAM = 3
BUCKET_BITS = 14
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> np.ndarray:
    """Hash buckets of all letter sequences of a text, lower-cased; empty if it has no letter."""
    chars = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[chars]
    chars = np.where(letter, chars, 32).astype(np.uint32)
    grams, hashes, inside = [], np.zeros(len(chars), np.uint32), letter
    for n in range(1, MAX_GRAM + 1):
        end = len(chars) - n + 1
        hashes = hashes[:end] * np.uint32(0x01000193) + chars[n - 1:]
        inside = letter[:end] if n == 1 else inside[:end] | letter[n - 1:]
        mixed = (hashes + np.uint32(n)) * np.uint32(0x9E3779B1)
        grams.append((mixed >> np.uint32(32 - BUCKET_BITS))[inside])
    return np.concatenate(grams)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the product of embeddings and classifier (bucket by language), and its calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its calibrated probability, and whether that is too low to rely on."""
        grams = subwords(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, True
        logits = (self.weights[grams].mean(0) + self.bias) / self.temperature
        p = np.exp(logits - logits.max())
        best = int(p.argmax())
        score = float(p[best] / p.sum())
        return self.languages[best], score, score < self.least_score


def _sample_counts(labelled: DataFrame, max_rows: int) -> pd.DataFrame:
    """Bucket counts of at most ``max_rows`` whole texts, with their language; the rows are chosen by hash."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counted = [np.unique(subwords(t), return_counts=True) for t in b["text"]]
            yield pd.DataFrame({"lang": b["lang"], "buckets": [u.astype("<u2").tobytes() for u, _ in counted],
                                "counts": [c.astype("<f4").tobytes() for _, c in counted]})

    rows = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
    return (rows.join(F.broadcast(chosen), "doc_id", "left_semi")
            .mapInPandas(run, "lang string, buckets binary, counts binary").limit(max_rows).toPandas())


def fit(labelled: DataFrame, max_rows: int = 4_000, dimensions: int = 16, epochs: int = 12, batch: int = 32,
        rate: float = 0.5, accepted_errors: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train on rows (``doc_id``, ``text``, ``lang``); rows with a null text or language are skipped.

    At most ``max_rows`` rows are used. A fifth of them is not trained on: it
    sets the temperature that makes scores probabilities, and the score below
    which a prediction is rejected so that at most ``accepted_errors`` of the
    accepted ones are wrong. Without any labelled text every prediction is ``und``.
    """
    sample = _sample_counts(labelled, max_rows)
    sample = sample[sample["buckets"].map(len) > 0].reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, sample["lang"].to_numpy(str))
    order = rng.permutation(len(sample))
    calibrate, train = order[:len(order) // 5], order[len(order) // 5:]
    size = 1 << BUCKET_BITS
    embeddings = rng.normal(0, 1 / dimensions, (size, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    squares = [np.full_like(p, 1e-6) for p in (embeddings, weights, bias)]

    def averages(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), size), np.float32)
        for k, i in enumerate(rows):
            counts = np.frombuffer(sample["counts"][i], "<f4")
            x[k, np.frombuffer(sample["buckets"][i], "<u2")] = counts / counts.sum()
        return x

    for epoch in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), batch):
            rows = train[at:at + batch]
            x = averages(rows)
            hidden = x @ embeddings
            logits = hidden @ weights + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), target[rows]] -= 1
            p /= len(rows)
            steps = (x.T @ (p @ weights.T), hidden.T @ p, p.sum(0))
            for parameter, gradient, square in zip((embeddings, weights, bias), steps, squares, strict=True):
                square += gradient * gradient
                parameter -= rate / (1 + epoch) * gradient / np.sqrt(square)

    table = (embeddings @ weights).astype(np.float32)
    held = calibrate if len(calibrate) else train
    logits, truth = np.concatenate([averages(held[i:i + 256]) @ table + bias for i in range(0, len(held), 256)]), target[held]
    temperatures = np.geomspace(0.05, 20, 60)

    def probabilities(t: float) -> np.ndarray:
        p = np.exp((logits - logits.max(1, keepdims=True)) / t)
        return p / p.sum(1, keepdims=True)

    losses = [-np.log(probabilities(t)[np.arange(len(held)), truth] + 1e-9).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    p = probabilities(temperature)
    by_score = np.argsort(-p.max(1), kind="stable")
    wrong = np.cumsum(p.argmax(1)[by_score] != truth[by_score]) / np.arange(1, len(held) + 1)
    accepted = np.flatnonzero(wrong <= accepted_errors)
    least = float(p.max(1)[by_score][accepted[-1]]) if len(accepted) else 1.0
    return LanguageModel(languages, table, bias, temperature, min(least, 0.9))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``doc_id``, ``lang_pred``, ``score``, ``rejected``) per document, from its whole text.

    A null text or one without a letter gives ``und`` with score 0. ``rejected``
    marks predictions too uncertain to act on.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [model.predict(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "rejected": [f[2] for f in found]})

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, "doc_id bigint, lang_pred string, score double, rejected boolean"))
