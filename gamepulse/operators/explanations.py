"""How much each feature adds to the score of a boosted-tree model."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log-odds of a leaf, and the features on its path with the range (above low, up to high) that leads to it.
Leaf = tuple[float, np.ndarray, np.ndarray, np.ndarray]


def leaves(model: GBTClassificationModel) -> list[Leaf]:
    """All leaves of the model's trees; a row's log-odds are the sum of those that it reaches."""
    found = []
    for tree, weight in zip(model.trees, model.treeWeights):
        open_nodes = [(tree._call_java("rootNode"), {})]
        while open_nodes:
            node, ranges = open_nodes.pop()
            if node.getClass().getSimpleName() == "LeafNode":
                low, high = np.array(list(ranges.values())).reshape(-1, 2).T
                # The model's probability is 1 / (1 + exp(-2 * sum)).
                found.append((2 * weight * node.prediction(), np.array(list(ranges), int), low, high))
                continue
            feature, cut = node.split().featureIndex(), node.split().threshold()
            low, high = ranges.get(feature, (-np.inf, np.inf))
            open_nodes += [(node.leftChild(), ranges | {feature: (low, min(high, cut))}),
                           (node.rightChild(), ranges | {feature: (max(low, cut), high)})]
    return found


def shapley_values(rows: np.ndarray, base: np.ndarray, paths: list[Leaf]) -> tuple[np.ndarray, float, np.ndarray]:
    """Shapley value of every feature of every row, the log-odds of ``base``, and those of the rows.

    Features join in any order and change from ``base`` to the row's value. A leaf is reached
    once all features that only the row's value lets through have joined and before any
    that only the base value lets through; the share of such orders has a closed form.
    """
    width = rows.shape[1] + 1
    share = np.array([[factorial(max(a - 1, 0)) * factorial(b) / factorial(a + b) for b in range(width)] for a in range(width)])
    values, start, end = np.zeros(rows.shape), 0.0, np.zeros(len(rows))
    for value, features, low, high in paths:
        own = (rows[:, features] > low) & (rows[:, features] <= high)
        first = (base[features] > low) & (base[features] <= high)
        start += value * first.all()
        end += value * own.all(axis=1)
        opens, shuts = own & ~first, first & ~own
        a, b = opens.sum(axis=1), shuts.sum(axis=1)
        change = opens * share[a, b][:, None] - shuts * share[b, a][:, None]
        values[:, features] += value * change * (own | first).all(axis=1)[:, None]
    return values, start, end


def explained_scores(players: DataFrame, model: GBTClassificationModel, means: dict[str, float], features: Sequence[str]) -> DataFrame:
    """One row per player and feature: its value, its ``contribution`` to the log-odds, and its rank.

    ``baseline`` is the score of a player with all features at ``means``, ``log_odds`` the
    player's own; the contributions are the difference. A missing value counts as the mean.
    Scores come from the model's leaves, so the work per player is the same for all.
    """
    names, paths = np.array(features), leaves(model)
    base = np.array([means[f] for f in features], float)

    def explain(batches):
        for batch in batches:
            own = batch[list(features)].to_numpy(float)
            values, start, end = shapley_values(np.where(np.isnan(own), base, own), base, paths)
            ranks = np.argsort(np.argsort(-values, axis=1, kind="stable"), axis=1) + 1
            n = len(names)
            yield pd.DataFrame({"player_id": np.repeat(batch["player_id"].to_numpy(), n), "feature": np.tile(names, len(batch)),
                                "value": own.ravel(), "contribution": values.ravel(), "rank": ranks.ravel(),
                                "baseline": start, "log_odds": np.repeat(end, n)})

    schema = "player_id string, feature string, value double, contribution double, rank int, baseline double, log_odds double"
    rows = players.select("player_id", *[F.col(f).cast("double").alias(f) for f in features])
    return rows.mapInPandas(explain, schema).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
