"""Packing related documents into the same training sequences, in the order of a space-filling curve.

Each document's tokens are hashed to a vector that a fixed random matrix projects
to four dimensions. The position along a Hilbert curve through them orders the
documents, so that neighbours in the order use similar words. Sequences are then
filled one after another along the curve.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.packing import TokenIds
from clickpulse.session import scratch_path

# Hashed vectors have 2 ** HASH_BITS components.
HASH_BITS = 10
DIMENSIONS = 4
# Bits of each coordinate; all of them together fit a signed 64-bit key.
COORDINATE_BITS = 15


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of whole coordinates below ``2 ** bits`` along the Hilbert curve.

    The method is that of J. Skilling, "Programming the Hilbert curve" (2004):
    undo the turns of ever smaller cells, then read the Gray code across the axes.
    """
    axes = [column.astype(np.int64) for column in points.T]
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:
        below = level - 1
        for i, axis in enumerate(axes):
            upper = (axis & level) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[i] = axis ^ swap if i else axis
            axes[0] = axes[0] ^ np.where(upper, below, swap if i else 0)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), np.int64)
    for level in levels:
        turned ^= np.where(axes[-1] & level, level - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> b & 1)
    return keys


def _coordinates(documents: list[np.ndarray]) -> np.ndarray:
    """Four whole coordinates for each document's token ids, nearly equal for documents with nearly the same tokens."""
    vectors = np.zeros((len(documents), 1 << HASH_BITS), np.float32)
    for vector, ids in zip(vectors, documents, strict=True):
        hashed = (ids * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
        vector[:] = np.bincount(hashed, minlength=1 << HASH_BITS)
    # Square roots keep frequent words from hiding the others. Each projection is then nearly always between -4 and 4.
    vectors = np.sqrt(vectors) / np.sqrt(vectors.sum(axis=1, keepdims=True))
    projected = vectors @ np.random.default_rng(7).standard_normal((1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    top = (1 << COORDINATE_BITS) - 1
    return np.clip((projected + 4) / 8 * top, 0, top).astype(np.int64)


def tokens_on_curve(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                    end_id: int = 2) -> DataFrame:
    """Each document's token ids with ``end_id`` at the end, and where it lies on the curve.

    Columns: ``doc_id``, ``doc_tokens``, ``curve`` and ``ids``, little-endian
    unsigned integers of 16 bits, or of 32 if the vocabulary needs them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_file)
        kind = _id_type(tokens.tokenizer.get_vocab_size())
        end = int(end_id).to_bytes(4, "little")
        for b in batches:
            for at in range(0, len(b), 1000):
                part = b.slice(at, 1000)
                ids = [np.frombuffer(tokens.encode(text or "") + end, "<u4") for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "doc_tokens": [len(i) for i in ids],
                    "curve": hilbert_keys(_coordinates(ids), COORDINATE_BITS), "ids": [i.astype(kind).tobytes() for i in ids]})

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, doc_tokens bigint, curve bigint, ids binary"))


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def powers_of_two(length: int) -> list[int]:
    """The distinct powers of two that add up to ``length``, largest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def fill(waiting: deque, lengths: Iterable[int], sequence: int) -> list[tuple]:
    """Take documents (id, start, token ids, tokens in all) off ``waiting`` to fill sequences of the given lengths.

    A document that crosses the end of a sequence is cut there, and its rest is
    put back. The first sequence gets the number ``sequence``.
    """
    pieces = []
    for number, length in enumerate(lengths, sequence):
        offset = 0
        while offset < length:
            doc_id, start, ids, doc_tokens = waiting.popleft()
            here, rest = ids[:length - offset], ids[length - offset:]
            pieces.append((doc_id, start, len(here), crc32(here), doc_tokens, number, offset))
            offset += len(here)
            if len(rest):
                waiting.appendleft((doc_id, start + len(here), rest, doc_tokens))
    return pieces


def pack_along_curve(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
                     capacity: int = 4096, task_tokens: int = 32_000_000) -> DataFrame:
    """Tokenize documents and fill sequences of ``capacity`` tokens with neighbours on the curve.

    One row per piece: ``doc_id``; ``start``, its document's tokens before it;
    ``length``; ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id``; and ``offset``, its place there, gapless from 0.
    Every sequence is full. What is left at the end of a task goes into sequences
    whose lengths are smaller powers of two, which batches of that length take
    without padding.

    Null and empty texts are the end id alone. Repeated rows and rows without an id
    are documents each. Copies lie side by side, in as many tasks as they need.
    Other columns are not used.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    tokens_on_curve(docs, tokenizer_file, id_col, text_col, end_id).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    tokens = spark.read.parquet(path)
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*pieces)] or [pa.array([], pa.int64())] * len(columns), columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, waiting, held = TaskContext.get().partitionId() << 40, deque(), 0
        for b in batches:
            for doc_id, doc_tokens, ids in zip(*(b[c].to_pylist() for c in ("doc_id", "doc_tokens", "ids")), strict=True):
                kind = "<u2" if len(ids) == 2 * doc_tokens else "<u4"
                waiting.append((doc_id, 0, np.frombuffer(ids, kind).astype("<u4"), doc_tokens))
                held += doc_tokens
            full, held = divmod(held, capacity)
            yield rows(fill(waiting, [capacity] * full, sequence))
            sequence += full
        yield rows(fill(waiting, powers_of_two(held), sequence))

    order = ["curve", "doc_id", "row"]
    return (tokens.repartitionByRange(-(-total // task_tokens) or 1, *order).sortWithinPartitions(*order)
            .select("doc_id", "doc_tokens", "ids")
            .mapInArrow(run, ", ".join(f"{c} bigint" for c in columns)))
