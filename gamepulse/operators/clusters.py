"""Groups of players by similar behaviour, found without labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import materialize

SEEDS = (1, 2, 3, 4)


def scaled(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` centred on their mean and divided by their population deviation.

    A missing value takes the mean, 0 if there is none; a deviation of 0 counts as 1.
    """
    means = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns]).first()
    filled = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in columns})
    spread = filled.agg(*[F.stddev_pop(c).alias(c) for c in columns]).first()
    return filled.withColumns({c: (F.col(c) - means[c]) / (spread[c] or 1.0) for c in columns})


def clustered(rows: DataFrame, key: str, columns: Sequence[str], k: int = 8, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """k-means groups of ``rows`` in the space of their scaled ``columns``.

    One row per ``key``: ``cluster`` from 0, ``distance`` to the mean of the cluster's rows, and
    ``cluster_players``, its size. There are fewer than ``k`` clusters if fewer rows differ. The
    start matters, so of several ``seeds`` the tightest grouping is kept.
    """
    points = materialize(VectorAssembler(inputCols=list(columns), outputCol="_point").transform(scaled(rows, columns)).select(key, "_point", *columns))
    different = points.select(*columns).distinct().limit(k).count()
    if not different:
        return points.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), F.lit(0).cast("long").alias("cluster_players"))
    if different == 1:
        found = points.withColumn("cluster", F.lit(0))
    else:
        fits = [KMeans(k=different, seed=seed, maxIter=200, tol=1e-6, featuresCol="_point", predictionCol="cluster").fit(points) for seed in seeds]
        found = min(fits, key=lambda model: model.summary.trainingCost).transform(points)
    found = materialize(found.drop("_point"))
    means = found.groupBy("cluster").agg(F.count("*").alias("cluster_players"), *[F.avg(c).alias(f"_mean_{c}") for c in columns])
    distance = F.sqrt(sum((F.pow(F.col(c) - F.col(f"_mean_{c}"), 2) for c in columns), F.lit(0.0)))
    return found.join(means, "cluster").select(key, "cluster", distance.alias("distance"), "cluster_players")
