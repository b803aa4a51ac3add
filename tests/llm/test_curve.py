"""Packing along the curve: the curve itself, exact round trips of token ids, and which documents end up together."""

import itertools
from zlib import crc32

import numpy as np

from clickpulse.llm import jobs
from clickpulse.llm.curve import hilbert_keys, pack_along_curve, powers_of_two
from clickpulse.llm.packing import TokenIds

DOCS = "doc_id long, text string, ids string, curve double"


def test_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 1), (2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def packed(spark, rows, **settings):
    return pack_along_curve(spark.createDataFrame([(*r, "x", 0.5) for r in rows], DOCS), jobs.tokenizer_file(), **settings).collect()


# Made-up texts: short and very long ones, copies, and repeated and missing ids.
def test_each_token_lies_in_one_piece_and_nothing_is_padded(spark):
    rows = [(i, f"w{i % 7} and more " * (i % 40)) for i in range(300)] + [(1000 + i, "the same text") for i in range(300)]
    rows += [(5000, None), (5001, ""), (5002, "long text " * 50_000), (None, "no id"), (None, "no id"), (5003, "twin"), (5003, "twin"), (2**62 + 1, "big id")]
    pieces = packed(spark, rows, capacity=256, task_tokens=20_000)
    tokens = TokenIds(jobs.tokenizer_file())
    ids = {i: tokens.encode(t or "") + (2).to_bytes(4, "little") for i, t in rows}
    for r in pieces:
        whole = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(whole) // 4
        assert r["ids_crc32"] == crc32(whole[4 * r["start"]:4 * (r["start"] + r["length"])])
    starts = {}
    for r in pieces:
        starts.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for i, cuts in starts.items():
        assert sum(n for _, n in cuts) == len(ids[i]) // 4 * sum(r[0] == i for r in rows)
        if sum(r[0] == i for r in rows) == 1:
            assert [s for s, _ in sorted(cuts)] == [0, *itertools.accumulate(n for _, n in sorted(cuts)[:-1])]
    assert set(starts) == set(ids)
    lengths = {}
    for r in sorted(pieces, key=lambda r: r["offset"]):
        assert r["offset"] == lengths.get(r["sequence_id"], 0)
        lengths[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())


def test_related_documents_share_sequences(spark):
    rng = np.random.default_rng(5)
    stock = [[f"{a}{b}" for b in range(30)] for a in ("red", "sea", "law", "gas")]
    rows = [(i, " ".join(rng.choice(stock[i % 4], 60))) for i in range(400)]
    topics = {}
    for r in packed(spark, rows, capacity=1024):
        topics.setdefault(r["sequence_id"], []).append(r["doc_id"] % 4)
    same = sum(max(t.count(k) for k in range(4)) for t in topics.values())
    assert same > 0.9 * sum(map(len, topics.values()))


def test_lengths_split_into_powers_of_two(spark):
    assert powers_of_two(0) == [] and powers_of_two(4095) == [2048 >> i for i in range(12)] and powers_of_two(96) == [64, 32]
    assert packed(spark, []) == []
