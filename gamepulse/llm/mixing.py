"""Mixing of sources to target shares by repeating documents at random."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.tables import read, small, store

SALTS = 64


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """Mean repetition ``rate`` of each source's documents.

    A source's target share of the mixture's characters is its weight in ``weights`` over
    their sum (sources not named there get none). Without weights, it is proportional to
    the source's characters to the power ``temper``, which lifts small sources. The mixture
    has ``epochs`` times the characters of the input. Null is a source of its own; a source
    without any text keeps a rate of ``epochs`` where its weight isn't zero.
    """
    sizes = store(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("chars")))
    if weights is None:
        weight = F.pow("chars", F.lit(temper))
    else:
        named = [F.when(F.col("source") == s, F.lit(float(w))) for s, w in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    total = weighted.where("chars > 0").agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    if total.weight == 0:
        raise ValueError("no source with text has a positive weight")
    share = F.col("weight") / F.col("chars") * ((total.chars or 0.0) / (total.weight or 1.0))
    unread = F.lit(1.0) if weights is None else F.when(F.col("weight") > 0, 1.0).otherwise(0.0)
    return weighted.select("source", (F.when(F.col("chars") > 0, share).otherwise(unread) * epochs).alias("rate"))


def _with_steps(rates: DataFrame) -> DataFrame:
    """Add ``steps``: the distribution function of a Poisson variable with mean ``rate``."""

    def steps(frames):
        for frame in frames:
            yield frame.assign(steps=[poisson_steps(r) for r in frame["rate"]])

    return rates.mapInPandas(steps, "source string, rate double, steps array<double>")


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... up to where double precision reaches one."""
    if not rate > 0:
        return [1.0]
    k = np.arange(int(rate + 12 * np.sqrt(rate) + 30))
    logs = k * np.log(rate) - rate - np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
    return np.minimum(np.cumsum(np.exp(logs)), 1.0).tolist()


def mixed(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times and shuffle the result globally.

    ``rates`` has the mean per source. The count inverts the Poisson distribution at a
    number between 0 and 1 that depends on ``seed`` and the document id only, so that every
    run gives the same mixture. ``copy`` numbers a document's repetitions from 1
    and replaces a column of that name. Rows are
    dealt to partitions and sorted by random keys. Rows under one id repeat equally often.
    """
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != "copy"]
    docs = docs.select("doc_id", "source", F.struct("*").alias("row"))
    steps = store(_with_steps(rates).toDF("rate_source", "rate", "rate_steps"))
    known = small(steps, 100_000)
    match = F.col("source").eqNullSafe(F.col("rate_source"))
    if known is steps:
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
        docs = docs.withColumn("rate_salt", salt)
        known = steps.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        match &= F.col("rate_salt") == F.col("salt")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("count"), "doc_id"), 11) + 0.5) / float(1 << 53)
    count = F.aggregate("rate_steps", F.lit(0), lambda n, p: n + F.when(p < u, 1).otherwise(0))
    keys = [F.xxhash64(F.lit(seed), F.lit(part), "doc_id", "copy") for part in ("partition", "place")]
    return (docs.join(known, match).withColumn("repetitions", count).where("repetitions > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("repetitions"))).alias("copy"))
            .repartition(keys[0]).sortWithinPartitions(keys[1]))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` mixed to target weights; see ``source_rates`` and ``mixed``."""
    return mixed(docs, source_rates(docs, weights), seed)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that small sources weigh more, at the size of the input."""
    return mix_sources(read(spark, root, "documents"))
