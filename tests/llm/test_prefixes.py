"""The tree of conversation prefixes against a tree built in plain Python."""

import hashlib
import random
import re

from clickpulse.llm.prefixes import prefix_tree

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, key string, depth string"


def plain_tree(rows):
    members = {}
    for conv_id, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    first = {p: min((c for c, _ in m if c is not None), default=None) for p, m in members.items()}
    nodes = []
    for p, m in members.items():
        below = [q for q in members if q[:len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = [q for q in below if not any(r[:len(q)] == q and len(r) > len(q) for r in below)]
        saved = sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in below if q)
        ends = ",".join(map(str, sorted(c for c, n in m if n == len(p) and c is not None)))
        nodes.append((first[p], len(p), first[p[:-1]] if p else None, len(m), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


# Made-up turns from a small stock, so that many conversations start alike.
def test_tree_equals_the_plain_one(spark):
    rng = random.Random(3)
    stock = [("user", "a b  c"), ("assistant", "ok"), ("user", None), (None, "x\ty z"), ("userx", ""), ("user", "x"), ("", "1:a")]
    rows = [(rng.randrange(-9000, 9000), [rng.choice(stock[:3 + i % 5]) for _ in range(rng.randint(0, 6))]) for i in range(300)]
    rows += [(20_000 + i, [stock[0], stock[1]]) for i in range(400)] + [(7, None), (7, []), (7, [stock[0]]), (7, [stock[0]]), (None, [stock[5]]),
                                                                        (None, [("lone", "one two")]), (8, [("user", "w " * 100_000)] * 40)]
    got = prefix_tree(spark.createDataFrame([(*r, "k", "d") for r in rows], CONVERSATIONS)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_tree(rows)))


def test_no_conversations_and_one_without_turns(spark):
    none = spark.createDataFrame([], CONVERSATIONS)
    assert prefix_tree(none).count() == 0
    one = prefix_tree(spark.createDataFrame([(5, [], "", "")], CONVERSATIONS)).collect()
    assert [tuple(r) for r in one] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]
