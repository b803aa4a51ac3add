"""Order-dependent scans that stay parallel when one key holds a large share of rows.

Spark has no arrival order, so every operator here takes an explicit
``order`` that is unique within a key. A plain ``Window.partitionBy(key)``
puts all of a key's rows into one task; a key holding a third of the data
would then be one task holding a third of the data. These operators split
each key's rows further by a *bucket* that is monotone in the order (for
example the hour of the event time):

* the order-dependent work runs per ``(key, bucket)``, in parallel;
* a small table with one row per ``(key, bucket)`` carries what crosses a
  bucket boundary (a prefix total, the next bucket's first row);
* it is joined back on ``(key, bucket)``, the partitioning the window
  already uses, so the large side is not shuffled again.

The same plan runs at every size, so sums of doubles add up in the same order
however many rows a key has. Pass ``split=False`` for keys known to be small.

Keys must be non-null; callers filter or coalesce null keys first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _combine(kind: str, prefix: Column, current: Column) -> Column:
    if kind == "sum":
        return F.when(prefix.isNull(), current).when(current.isNull(), prefix).otherwise(prefix + current)
    if kind == "max":
        return F.when(prefix.isNull(), current).when(current.isNull(), prefix).otherwise(F.greatest(prefix, current))
    if kind == "min":
        return F.when(prefix.isNull(), current).when(current.isNull(), prefix).otherwise(F.least(prefix, current))
    raise ValueError(kind)


def _agg(kind: str, c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def running(df: DataFrame, keys: list[str], order: list[str | Column], aggs: dict[str, tuple[str, Column]],
            bucket: Column, inclusive: bool = True, split: bool = True) -> DataFrame:
    """Add running aggregates per key, one value per input row.

    With ``inclusive`` the row itself is included; otherwise only the key's
    earlier rows are. As in SQL, the value is null while every value so far is null.

    ``aggs`` maps an output name to ``(kind, value)`` with kind ``sum``,
    ``max`` or ``min``; ``max``/``min`` of a struct give arg-max/arg-min rows
    with ties broken by the struct's later fields. ``bucket`` must not
    decrease along ``order`` within a key. Without ``split``
    each key is scanned by one task.
    """
    frame_end = 0 if inclusive else -1
    if not split:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.select(*df.columns, *[_agg(kind, v).over(w).alias(n) for n, (kind, v) in aggs.items()])
    d = df.withColumn(_B, bucket)
    for n, (kind, v) in aggs.items():
        d = d.withColumn(f"_v_{n}", v)
    per_bucket = d.groupBy(*keys, _B).agg(*[_agg(kind, f"_v_{n}").alias(f"_t_{n}") for n, (kind, _) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, _B, *[_agg(kind, f"_t_{n}").over(before).alias(f"_p_{n}")
                                            for n, (kind, _) in aggs.items()])
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                        0 if inclusive else -1)
    d = d.select("*", *[_agg(kind, f"_v_{n}").over(within).alias(f"_r_{n}") for n, (kind, _) in aggs.items()])
    out = d.join(prefix, [*keys, _B], "inner")
    out = out.select(*df.columns, *[_combine(kind, F.col(f"_p_{n}"), F.col(f"_r_{n}")).alias(n)
                                    for n, (kind, _) in aggs.items()])
    return out


def adjacent(df: DataFrame, keys: list[str], order: list[str], cols: list[str], bucket: Column,
             direction: str = "next", name: str = "_adj", split: bool = True) -> DataFrame:
    """Attach the key's next (or previous) row as a struct column ``name``.

    ``order`` names columns sorted ascending, nulls first, and must be unique
    within a key up to identical rows. The last row of a key gets null for
    ``next``, the first row null for ``prev``.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    step = F.lead if direction == "next" else F.lag
    if not split:
        return df.withColumn(name, step(payload).over(Window.partitionBy(*keys).orderBy(*order)))
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn(name, step(payload).over(w))
    ordered = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], payload.alias("_p"))
    edge = F.min(ordered) if direction == "next" else F.max(ordered)
    edges = d.groupBy(*keys, _B).agg(edge.alias("_edge"))
    wb = Window.partitionBy(*keys).orderBy(_B)
    edges = edges.select(*keys, _B, step(F.col("_edge._p")).over(wb).alias("_cross"))
    out = d.join(edges, [*keys, _B], "inner")
    return out.select(*df.columns, F.coalesce(F.col(name), F.col("_cross")).alias(name))


def run_ids(df: DataFrame, keys: list[str], order: list[str | Column], starts: Column, bucket: Column,
            name: str = "run", split: bool = True) -> DataFrame:
    """Number runs within each key: ``name`` increases by one at every row where ``starts`` holds."""
    return running(df, keys, order, {name: ("sum", starts.cast("bigint"))}, bucket, split=split)


def range_count_ahead(df: DataFrame, keys: list[str], ts: str, tie: str, span: int, bucket_size: int) -> DataFrame:
    """Per row, how many of the key's rows from it onward (``ts, tie`` order) lie less than ``span`` after it.

    Adds ``ahead`` and ``_pos``, the row's place within its key from 1. ``tie`` must
    differ between a key's rows. Each row also asks, at the end of its span, how many
    rows came before; both numbers are running counts, split into buckets of
    ``bucket_size``, so neither a key nor one span of it has to fit a task.
    """
    end = F.coalesce(F.try_add(F.col(ts), F.lit(span).cast("bigint")), F.lit(2**63 - 1))
    asked = df.select(*keys, F.col(tie).alias("_tie"), F.struct(*df.columns).alias("_row"), F.explode(F.array(
        F.struct(F.col(ts).alias("_t"), F.lit(1).alias("_is_row")), F.struct(end.alias("_t"), F.lit(0).alias("_is_row")))).alias("_a"))
    asked = asked.select(*keys, "_tie", "_a.*", F.when(F.col("_a._is_row") == 1, F.col("_row")).alias("_row"))
    # An end comes before the rows of its own time.
    counted = running(asked, keys, ["_t", "_is_row", "_tie"], {"_n": ("sum", F.col("_is_row").cast("bigint"))},
                      F.floor(F.col("_t") / F.lit(bucket_size)))
    is_row = F.col("_is_row") == 1
    both = counted.groupBy(*keys, "_tie").agg(F.first("_row", ignorenulls=True).alias("_row"), F.max(F.when(is_row, F.col("_n"))).alias("_pos"),
                                              F.max(F.when(~is_row, F.col("_n"))).alias("_upto"))
    return both.select("_row.*", "_pos", (F.col("_upto") - F.col("_pos") + 1).alias("ahead"))
