"""Isolation-forest scores: how few random cuts set a row apart from the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 100
SAMPLE = 256
DEPTH = 8


def mean_path(rows: int) -> float:
    """Average depth at which random cuts isolate one of ``rows`` different rows."""
    return 0.0 if rows < 2 else 2 * sum(1 / i for i in range(1, rows)) - 2 * (rows - 1) / rows


@dataclass(frozen=True)
class Tree:
    """Nodes by number. A leaf cuts at infinity on feature 0 and leads to itself."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    path: np.ndarray

    def paths(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            at = np.where(rows[np.arange(len(rows)), self.feature[at]] < self.cut[at], self.below[at], self.above[at])
        return self.path[at]


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> Tree:
    """Cut ``rows`` at random until they are alone, equal or ``DEPTH`` cuts deep."""
    nodes: list[list[float]] = []

    def grow(part: np.ndarray, depth: int) -> int:
        number = len(nodes)
        nodes.append([0, np.inf, number, number, depth + mean_path(len(part))])
        low, high = part.min(0), part.max(0)
        varying = np.flatnonzero(low < high)
        if depth < DEPTH and len(varying):
            feature = rng.choice(varying)
            # Rows below the cut go one way; drawn above the lowest value, so that neither side is empty.
            cut = max(rng.uniform(low[feature], high[feature]), np.nextafter(low[feature], np.inf))
            under = part[:, feature] < cut
            nodes[number][:4] = [feature, cut, grow(part[under], depth + 1), grow(part[~under], depth + 1)]
        return number

    grow(rows, 0)
    feature, cut, below, above, path = np.array(nodes).T
    return Tree(feature.astype(int), cut, below.astype(int), above.astype(int), path)


def anomaly_scores(rows: DataFrame, key: str, columns: Sequence[str], seed: int = 42) -> DataFrame:
    """``key, anomaly_score`` of every row: near 1 for unusual rows, below 0.5 for ordinary ones.

    A missing value takes the column's mean, 0 if it has none. Each of the trees learns from
    ``SAMPLE`` random rows, drawn from at most ``TREES * SAMPLE`` that reach the driver; every
    row is scored. A single row has nothing to differ from and scores null.
    """
    means = rows.agg(*[F.coalesce(F.avg(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]).first()
    filled = rows.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in columns])
    pool = filled.orderBy(F.xxhash64(F.lit(seed), key), key).limit(TREES * SAMPLE).toPandas()[list(columns)].to_numpy(float)
    if len(pool) < 2:
        return rows.select(key, F.lit(None).cast("double").alias("anomaly_score"))
    rng, size = np.random.default_rng(seed), min(SAMPLE, len(pool))
    trees = [grow_tree(pool[rng.choice(len(pool), size, replace=False)], rng) for _ in range(TREES)]

    def score(batches):
        for batch in batches:
            values = batch[list(columns)].to_numpy(float)
            path = sum(tree.paths(values) for tree in trees) / TREES
            yield pd.DataFrame({key: batch[key], "anomaly_score": 2 ** (-path / mean_path(size))})

    return filled.mapInPandas(score, f"{key} {rows.schema[key].dataType.simpleString()}, anomaly_score double")
