"""Routing rows to named outputs: independent filters, tag lists and first-match side outputs.

All are single passes of column expressions; each output can then be written
to its own folder with one ``partitionBy('route')`` write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_filter(df: DataFrame, conditions: dict[str, Column], route: str = "route") -> DataFrame:
    """One row per (input row, output whose condition it meets); conditions are independent."""
    tags = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in conditions.items()]))
    return df.select(F.explode(tags).alias(route), *df.columns)


def split_by_filter_frames(df: DataFrame, conditions: dict[str, Column]) -> dict[str, DataFrame]:
    """The same split as separate DataFrames, one ``where`` per output."""
    return {n: df.where(c) for n, c in conditions.items()}


def side_output(df: DataFrame, rules: list[tuple[str, Column]], default: str, route: str = "route") -> DataFrame:
    """Each row gets exactly one route: the first rule it meets, else ``default``."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.select(expr.alias(route), *df.columns)


def write_routes(routed: DataFrame, path: str, route: str = "route", fmt: str = "parquet") -> None:
    """Write every route to its own folder ``path/route=<name>`` in one pass over the input."""
    routed.write.mode("overwrite").partitionBy(route).format(fmt).save(path)
