"""Nearest neighbours of vectors by a blocked matrix product on 8-bit codes."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.tables import read, store

QUERY_BLOCK, ROW_BLOCK, TILE = 2048, 8192, 1024


def _coded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, the scale of each row, and the length of what the codes miss."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest rows of each query as (distance, id), without rows of its own id.

    Distances between codes differ from the true ones by at most the lengths that both
    codings miss. Pairs that this leaves in question are computed from the vectors.
    """
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q, q_scale, q_missed = _coded(queries)
    q = q.astype(np.float32)
    q_square = (q.astype(float) ** 2).sum(1) * q_scale ** 2
    reach = np.full((len(query_ids), k), np.inf)
    for start in range(0, len(ids), TILE):
        tile, tile_ids = rows[start:start + TILE], ids[start:start + TILE]
        c, c_scale, c_missed = _coded(tile)
        c_square = (c.astype(float) ** 2).sum(1) * c_scale ** 2
        product = (q @ c.astype(np.float32).T).astype(float) * q_scale[:, None] * c_scale
        near = np.sqrt(np.maximum(q_square[:, None] + c_square - 2 * product, 0))
        doubt = (q_missed[:, None] + c_missed) + 1e-6 * (np.sqrt(q_square)[:, None] + np.sqrt(c_square))
        near[query_ids[:, None] == tile_ids] = np.inf
        reach = np.partition(np.hstack([reach, near + doubt]), k - 1, axis=1)[:, :k]
        a, b = np.nonzero((near - doubt <= reach.max(1)[:, None]) & np.isfinite(near))
        exact = np.sqrt(((queries[a] - tile[b]) ** 2).sum(1))
        for i, distance, j in zip(a.tolist(), exact.tolist(), tile_ids[b].tolist()):
            entry = (-distance, -j)
            if len(heaps[i]) < k:
                heapq.heappush(heaps[i], entry)
            elif entry > heaps[i][0]:
                heapq.heapreplace(heaps[i], entry)
    return [sorted((-d, -j) for d, j in heap) for heap in heaps]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row where ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearness is the Euclidean distance in double precision, ties going to the smaller id.
    A row's neighbours exclude rows of its own id. Null and zero vectors, those with null or
    non-finite components and rows without an id take no part. Only vectors of equal length
    are compared. Of queries that repeat an id, one counts.

    Queries and rows are dealt into blocks of bounded size, and every pair of blocks is one
    group of rows that a task multiplies in tiles. Results are exact.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = store(vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
                 .where(usable))
    size = F.size("vector").alias("size")
    queries = rows.where("is_query").dropDuplicates(["id"])
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    row_blocks, query_blocks = -(-counts.rows // ROW_BLOCK) or 1, -(-counts.queries // QUERY_BLOCK) or 1
    number = F.monotonically_increasing_id()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", size, (F.xxhash64("id") % query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))
    right = rows.select("id", "vector", size, (number % row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    right = right.withColumn("query_block", F.col("query_block").cast("long"))
    left = left.withColumn("query_block", F.pmod("query_block", F.lit(query_blocks))).withColumn("row_block", F.col("row_block").cast("long"))

    def match(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(r):
            ids = q["id"].to_numpy()
            near = nearest_in_block(ids, np.stack(q["vector"]), r["id"].to_numpy(), np.stack(r["vector"]), k)
            found = [(i, j, d) for i, pairs in zip(ids, near) for d, j in pairs]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["size", "query_block", "row_block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(match, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all others."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
