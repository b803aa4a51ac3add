"""Fill-in-the-middle training examples, cut and rearranged by one regular expression per text.

A model learns to fill gaps from texts whose middle is moved to the end, behind
marks for the prefix, the suffix and the middle. The counted, possessive groups of
the expression take exactly as many units as were drawn and never backtrack, so
the time is linear and the stack flat for texts of any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word, or any other single character.
UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the seed and a row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One training example per document: ``doc_id``, ``n`` (units in the text), ``form`` and ``output``.

    Both cuts are drawn evenly between units. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) for a share of the examples, or
    ``plain`` for texts left as they are: a share of all, empty ones, and those
    that hold a mark. Null texts count as empty. Rows with the same id, or with
    none, are drawn alike; every row stays. Other columns are not used.
    """
    first, second, to_plain, to_order = _draws(id_col, seed)
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("bigint").alias("n"),
                          first.alias("first"), second.alias("second"), to_plain.alias("to_plain"), to_order.alias("to_order"))
    cuts = [F.col(draw) % (F.col("n") + 1) for draw in ("first", "second")]
    start, end = F.least(*cuts), F.greatest(*cuts)
    marked = reduce(Column.__or__, [F.contains("text", F.lit(mark)) for mark in MARKS])
    plain = (F.col("n") == 0) | marked | (F.col("to_plain") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("to_order") % 100 < suffix_first_percent, "spm").otherwise("psm")
    pattern = F.format_string(rf"\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)((?s:.*+))\z", start, end - start)
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return counted.withColumn("form", form).select("doc_id", "n", "form", output.alias("output"))


def part(output: Column, mark: str) -> Column:
    """The part that follows ``mark`` in a rearranged text, up to the next mark or the end."""
    following = F.substring_index(output, mark, -1)
    return reduce(lambda text, other: F.substring_index(text, other, 1), [m for m in MARKS if m != mark], following)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    return F.when(form == "plain", output).otherwise(F.concat(*[part(output, m) for m in (PREFIX, MIDDLE, SUFFIX)]))
