"""Credentials in text: known formats by pattern, unknown ones by how random they look.

Long unbroken strings are taken as symbols of the narrowest encoding that fits
them and put through four randomness tests: equal use of the alphabet
(chi-squared), the number of runs above and below its middle, serial
correlation, and the shares of capitals, small letters and digits. Generated keys
pass; words, paths and numbers in order do not. Strings of one case, or of letters alone, could
also be words run together, so two more tests see whether their letters are those that words
use often, and whether vowels and consonants take turns. A string is discarded only where a
random one would hardly ever look as regular, so a key is found whatever else the texts hold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Paths and names join keys to other words. These are the stretches in which a key of some encoding can stand among them.
PARTS = tuple(re.compile(rf"[A-Za-z0-9{joined}]{{20,}}={{0,2}}") for joined in ("+/", "_-", "+", ""))
SMALL, CAPITALS, FIGURES = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings from narrow to wide, with their symbols in order.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("hex upper", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("small", SMALL),
    ("capitals", CAPITALS),
    ("letters", CAPITALS + SMALL),
    ("base36", SMALL + FIGURES),
    ("base36 upper", CAPITALS + FIGURES),
    ("base62", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64 url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
# Encodings whose strings could be words run together.
WORDY = {"small", "capitals", "letters", "base36", "base36 upper"}
# How often English uses each letter, in percent.
LETTER_SHARES = {
    "a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.8, "l": 4.0, "m": 2.4,
    "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.1, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 1.0, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.07,
}
COMMONNESS = {letter: math.log(share) for letter, share in LETTER_SHARES.items()}
SPANS = "array<struct<start:int, end:int, kind:string>>"


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, end, kind) of assignments, access keys and long hexadecimal strings, ordered."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


@lru_cache(10_000)
def _count_tail(n: int, share: float, count: int) -> float:
    """The probability that a count out of n lies at least this far out on its side, doubled."""
    def exactly(k: int) -> float:
        return math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                        + k * math.log(share) + (n - k) * math.log1p(-share))

    return 2 * math.fsum(map(exactly, range(count + 1) if count < n * share else range(count, n + 1)))


def encoding_of(value: str) -> tuple[str, str] | None:
    """The narrowest encoding that fits, and its symbols. None for numbers."""
    used = set(value)
    letters = value.isalpha()
    return None if value.isdigit() else next(
        (e for e in ENCODINGS if used <= set(e[1]) and not (letters and e[0] not in WORDY)), None)


def wordless(value: str) -> float:
    """The probability that random letters look at least as much like words as those of the value.

    The smaller of two tests' probabilities, times two: how common its letters are
    in words, and how often a vowel follows a consonant or the other way round.
    """
    letters = [c for c in value.lower() if c in COMMONNESS]
    n = len(letters)
    if n < 2:
        return 1.0
    weights = np.fromiter(COMMONNESS.values(), float)
    z = (sum(COMMONNESS[c] for c in letters) / n - weights.mean()) / weights.std() * math.sqrt(n)
    vowels = [c in "aeiou" for c in letters]
    turns, share = sum(a != b for a, b in zip(vowels, vowels[1:])), 2 * 5 * 21 / 26 ** 2
    common = _normal_tail(z) / 2 if z > 0 else 1.0
    return min(1.0, 2 * min(common, _count_tail(n - 1, share, turns) / 2 if turns >= (n - 1) * share else 1.0))


def randomness(value: str, encoding: str) -> float:
    """The probability that a random string of the encoding's symbols looks at least this regular.

    The smallest of the four tests' probabilities, times four.
    """
    n, size = len(value), len(encoding)
    place = {c: i for i, c in enumerate(encoding)}
    x = np.fromiter((place[c] for c in value), float, n)
    # Uniform use of the alphabet, by groups of neighbouring symbols that each expect five or more of the string.
    groups = max(2, min(size, n // 5))
    counts = np.bincount((x * groups // size).astype(int), minlength=groups)
    widths = np.bincount((np.arange(size) * groups // size), minlength=groups) * n / size
    chi = float(((counts - widths) ** 2 / widths).sum())
    k = groups - 1
    # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
    z = ((chi / k) ** (1 / 3) - 1 + 2 / (9 * k)) / math.sqrt(2 / (9 * k))
    uniform = _normal_tail(z) / 2 if z > 0 else 1.0
    high = x >= size / 2
    above, below = int(high.sum()), int(n - high.sum())
    if not above or not below:
        runs = 2.0 ** (1 - n)
    else:
        mean = 1 + 2 * above * below / n
        spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
        runs = _normal_tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    centred = x - x.mean()
    power = float(centred @ centred)
    serial = _normal_tail(float(centred[1:] @ centred[:-1]) / power * math.sqrt(n)) if power else 0.0
    classes = 1.0
    for is_class in (str.isupper, str.islower, str.isdigit):
        share = sum(map(is_class, encoding)) / size
        if 0 < share < 1:
            classes = min(classes, 3 * _count_tail(n, share, sum(map(is_class, value))))
    return min(1.0, 4 * min(uniform, runs, serial, classes))


def random_stretches(value: str, most_lost: float, most_wordy_lost: float) -> list[tuple[int, int]]:
    """Where a string looks random: as a whole, or else in parts. Parts that overlap become one."""
    def is_random(part: str) -> bool:
        part = part.rstrip("=")
        name, symbols = encoding_of(part) or ("", "")
        if name in WORDY and wordless(part) <= most_wordy_lost:
            return False
        return bool(name) and randomness(part, symbols) > most_lost

    if is_random(value):
        return [(0, len(value))]
    merged: list[tuple[int, int]] = []
    for a, z in sorted({m.span() for part in PARTS for m in part.finditer(value) if m.group() != value and is_random(m.group())}):
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(z, merged[-1][1]))
        else:
            merged.append((a, z))
    return merged


def _find(text: str, most_lost: float = 0.001, most_wordy_lost: float = 0.02) -> list[dict]:
    known = known_formats(text)
    found = list(known)
    at = 0
    # What stands before and after a known format is searched too.
    for a, z, _ in [*known, (len(text), len(text), 0)]:
        for m in CANDIDATE.finditer(text, at, max(at, a)):
            found += [(m.start() + i, m.start() + j, 3) for i, j in random_stretches(m.group(), most_lost, most_wordy_lost)]
        at = max(at, z)
    return [{"start": a, "end": z, "kind": KINDS[k]} for a, z, k in sorted(found, key=lambda s: (s[0], s[2], s[1]))]


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_lost: float = 0.001,
                     most_wordy_lost: float = 0.02) -> DataFrame:
    """One row (``doc_id``, ``spans``) per document: where its whole text holds credentials.

    ``spans`` is an array of (``start``, ``end``, ``kind``) in code points, end
    exclusive, ordered by start and then as ``KINDS``. Known formats are always
    listed. A long string is listed as random unless it looks so regular that at most the share
    ``most_lost`` of random strings would, or so much like words that at most ``most_wordy_lost`` of random strings of one
    case or of letters alone would; numbers are not tested. A key within a path or a longer name is found by itself. Null texts count as empty; empty texts have no spans.
    Repeated rows give repeated results.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "spans": [_find(t or "", most_lost, most_wordy_lost) for t in b["text"]]})

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"doc_id bigint, spans {SPANS}"))


def credential_spans(text: Column, most_lost: float = 0.001, most_wordy_lost: float = 0.02) -> Column:
    """The ``spans`` of ``find_credentials`` for a text column, row by row; without spans for null texts."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([_find(t or "", most_lost, most_wordy_lost) for t in texts], dtype=object)

    return F.pandas_udf(run, SPANS)(text)


def redacted(text: str, spans: str, mark: str = "[REDACTED]") -> Column:
    """The text column with every span of the ``spans`` column replaced by ``mark``; overlapping spans become one."""
    def add(done: Column, span: Column) -> Column:
        between = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        new = F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"])
        return F.struct(new.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), add,
                       lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.char_length(text))))
