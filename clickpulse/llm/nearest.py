"""Exact highest inner products for many queries at once, as a Voronoi join.

Pivots divide all vectors into cells. From each cell's size and radius follow
bounds on the scores any of its vectors can reach with a query; a query is sent
only to cells that could hold one of its best results, and solved there locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import cut_lineage


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which leaves inner products as they are."""
    out = np.zeros((len(values), width))
    for i, v in enumerate(values):
        out[i, :len(v)] = v
    return out


def _nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots ** 2).sum(1) - 2 * (x @ pivots.T)).argmin(1)


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 64, cell_rows: int = 20_000,
                 id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every query row, itself excluded.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores rank by the smaller id, and queries with fewer
    than ``k`` candidates get them all. Null vectors, ids, and vectors with a null, infinite or
    NaN component take no part. An id that repeats is one candidate per row, but one
    query (with its smallest vector), for which none of its rows is a candidate. Scores are exact while they and the product of
    the two lengths stay below 2**53.

    At most ``pivots`` vectors are pivots, chosen by hash. Cells are split into
    blocks of about ``cell_rows`` and so are the queries, so that no task holds
    more of either however many are alike.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    data = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    width = data.agg(F.max(F.size("v"))).first()[0] or 0
    chosen = data.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    centres = _matrix(chosen["v"], width)
    result = "query_id bigint, vec_id bigint, score bigint"
    if not len(centres):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = _matrix(b["v"], width)
            cell = _nearest_pivot(x, centres) if len(b) else np.zeros(0, int)
            yield b.assign(cell=cell, radius=np.linalg.norm(x - centres[cell], axis=1))

    cells = cut_lineage(data.mapInPandas(assign, "vec_id bigint, is_query boolean, v array<double>, cell int, radius double"))
    # One row per pivot.
    known = cells.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
                                      F.max("radius").alias("radius")).toPandas()
    at, size, radius = known["cell"].to_numpy(), known["n"].to_numpy(), known["radius"].to_numpy(float)
    blocks = -(-size // cell_rows)
    query_groups = -(-int(known["queries"].sum()) // cell_rows)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            q = _matrix(b["v"], width)
            middle = q @ centres[at].T
            reach = np.linalg.norm(q, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-3
            order = np.argsort(-(middle - reach), axis=1)
            # The best scores are at least those of the cells with the highest lower bounds that hold k others,
            # even if all rows with the query's id are among theirs.
            enough = (np.cumsum(size[order], axis=1) >= k + b["own"].to_numpy()[:, None])
            last = np.where(enough.any(1), enough.argmax(1), len(at) - 1)
            rows = np.arange(len(b))
            floor = np.where(enough.any(1), (middle - reach)[rows, order[rows, last]], -np.inf)
            query, cell = np.nonzero(middle + reach >= floor[:, None])
            times = blocks[cell]
            query, cell = np.repeat(query, times), np.repeat(cell, times)
            block = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
            yield pd.DataFrame({"query_id": b["vec_id"].to_numpy()[query], "v": b["v"].to_numpy()[query],
                                "cell": at[cell], "block": block})

    def solve(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("vec_id", kind="stable")
        ids, x = candidates["vec_id"].to_numpy(), _matrix(candidates["v"], width)
        found = []
        for i in range(0, len(queries), 256):
            part = queries.iloc[i:i + 256]
            own = part["query_id"].to_numpy()
            scores = _matrix(part["v"], width) @ x.T
            scores[own[:, None] == ids] = -np.inf
            # Stable sorting keeps equal scores in the order of their ids.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            top = np.take_along_axis(scores, best, 1)
            row, col = np.nonzero(top > -np.inf)
            found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[best[row, col]],
                                       "score": top[row, col].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    block_of = F.create_map(*[F.lit(int(v)) for pair in zip(at, blocks, strict=True) for v in pair])
    candidates = cells.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()),
                                                           block_of[F.col("cell")]).cast("int").alias("block"),
                              F.explode(F.sequence(F.lit(1), F.lit(max(1, query_groups)))).alias("queries"))
    queries = cells.groupBy("vec_id").agg(F.min(F.when(F.col("is_query"), F.col("v"))).alias("v"), F.count("*").alias("own")).where(
        "v is not null").mapInPandas(
        send, "query_id bigint, v array<double>, cell int, block int").withColumn(
        "queries", (F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_groups))) + 1).cast("int"))
    task = ("cell", "block", "queries")
    found = queries.groupBy(*task).cogroup(candidates.groupBy(*task)).applyInPandas(solve, result)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score")))
