"""Fill-in-the-middle examples against a plain loop over the same draws."""

import hashlib
import re

from pyspark.sql import functions as F

from clickpulse.llm.infilling import fill_in_middle, restored

DOCS = "doc_id long, text string, n long, form string"


def rebuilt(doc_id, text):
    """The expected example, cut from a list of units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", f"<P>{p}<S>{s}<M>{m}"


# Made-up texts with stray marks, line breaks, dollar signs, backslashes and characters beyond 16 bits.
def test_examples_equal_a_plain_loop_and_read_back(spark):
    texts = [None, "", "word", "a b", "x\r\n y $1 \\2 {3}", "été 🙂🙂 日本", "<P>", "has <S> inside", "<<P<S<M", "M>P>S>",
             "\x00 tab\t", "ß" * 50, "long words " * 40_000, "w" * 300_000, "." * 300_000]
    rows = [(i * 100 + k, t, 7, "x") for i in range(12) for k, t in enumerate(texts)] + [(None, "no id", 0, ""), (5, "twin", 0, ""), (5, "twin", 0, "")]
    examples = fill_in_middle(spark.createDataFrame(rows, DOCS))
    got = examples.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted(((r["doc_id"], r["n"], r["form"], r["output"]) for r in got), key=key) == sorted((rebuilt(r[0], r[1]) for r in rows), key=key)
    assert sorted(r["back"] for r in got) == sorted(r[1] or "" for r in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_examples(spark):
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0
