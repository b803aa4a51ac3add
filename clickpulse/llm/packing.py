"""Packing tokenized documents into training sequences of a fixed token budget.

Documents are tokenized once; only lengths and checksums travel from there. The
packer is a bounded-space online best-fit: a fixed number of open sequences,
found through a bit set of their free space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage

# Splits a word as the tokenizer file's own pre-tokenizer does.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# str.split() treats these control characters as white space; the tokenizer does not.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
# Below this character no text changes under NFC normalization.
FIRST_COMBINING = "̀"


class TokenIds:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never looks across it, so each distinct
    word is encoded once and kept. Plain words go to the tokenizer's model part
    by part; words that hold special-token strings or characters that
    normalization could change take its full path.
    """

    def __init__(self, tokenizer_file: str, kept_words: int = 1_000_000) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.parts = regex.compile(WORD_PARTS).findall
        self.kept_words = kept_words
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        # The byte-level alphabet: printable Latin-1 characters stand for themselves, the rest follow from 256.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.byte_chars = {b: b if b in printable else next(others) for b in range(256)}

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            chars = part if part.isascii() else part.encode().decode("latin-1").translate(self.byte_chars)
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(chars))
            self.known[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if "<|" in word or max(word) >= FIRST_COMBINING or min(word) < "!" or "\x7f" in word:
            return self._full(word)
        return b"".join(map(self._part, self.parts(word.lower())))

    def encode(self, text: str) -> bytes:
        if any(c in text for c in SEPARATOR_CONTROLS):
            return self._full(text)
        if len(self.words) > self.kept_words:
            self.words.clear()
            self.known.clear()
        words = text.split()
        kept = self.words
        for w in set(words).difference(kept):
            kept[w] = self._word(w)
        return b"".join(map(kept.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize each document, append ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before the piece), ``length`` and ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit integers). A null or empty text is the end id alone.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenIds(tokenizer_file)
        end = int(end_id).to_bytes(4, "little")
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = tokens.encode(text or "") + end
                rows += [(doc_id, p, p * capacity, len(cut) // 4, crc32(cut)) for p, cut in enumerate(
                    ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit ``s`` of ``free`` is set while some open sequence has exactly ``s`` free
    tokens, so the tightest one that takes a piece is the lowest set bit at or
    above its length. When a new sequence would exceed the bound, the fullest closes.
    """

    def __init__(self, capacity: int, bound: int) -> None:
        self.capacity, self.bound = capacity, bound
        self.free, self.count, self.opened = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.free &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.opened
            self.opened += 1
        if space > length:
            if self.count == self.bound:
                self._take((self.free & -self.free).bit_length() - 1)
            self.free |= 1 << (space - length)
            self.by_space[space - length].append(sequence)
            self.count += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = 4096, open_sequences: int = 1024,
         task_tokens: int = 32_000_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity`` tokens.

    Pieces of a sequence lie gaplessly from offset 0. The work is dealt evenly
    over as many tasks as the total length needs at ``task_tokens`` each, so that
    each packs thousands of sequences and the few it leaves part-filled hardly
    count. Longer pieces than the capacity are an error.
    """
    pieces = cut_lineage(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    columns = pieces.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for b in batches:
            if len(b) and b["length"].max() > capacity:
                raise ValueError(f"a piece is longer than the capacity of {capacity} tokens")
            placed = [bins.place(n) for n in b["length"].tolist()]
            yield b.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return (pieces.repartition(-(-total // task_tokens) or 1)
            .sortWithinPartitions(F.xxhash64(*columns), *columns).mapInPandas(run, schema))
