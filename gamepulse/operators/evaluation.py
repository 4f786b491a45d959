"""Binary-classifier evaluation: confusion counts, reports, ROC and PR curves, sweeps.

Inputs are scored rows with a 0/1 ``label`` and a ``score`` or a 0/1
``predicted``; optional ``keys`` (e.g. ``model``) evaluate several classifiers in
one pass. Counts come from single aggregations of conditional counts; curve
running sums use range-partitioned windows (``functions.curves``) so no step
runs in a single task, and neighbouring curve points meet by an equi-join on
their position rather than a global ``lag``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.curves import running_totals_desc, with_group_row

CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def confusion_matrix(scored: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Four (actual, predicted) cells per group, empty cells included with n 0."""
    keys = list(keys)
    aggs = [F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"_c{a}{p}")
            for a, p in CELLS]
    counts = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(f"_c{a}{p}").alias("n")) for a, p in CELLS])
    return counts.select(*keys, F.explode(cells).alias("_x")).select(
        *keys, F.col("_x.actual").cast("int").alias("actual"),
        F.col("_x.predicted").cast("int").alias("predicted"), F.col("_x.n").cast("long").alias("n"))


def _wide_counts(confusion: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    agg = [F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))
                 .otherwise(0)).cast("double").alias(name)
           for (a, p), name in zip(CELLS, ["tn", "fp", "fn", "tp"])]
    return confusion.groupBy(*keys).agg(*agg) if keys else confusion.agg(*agg)


def _safe(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_report(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Any 0/0 gives 0.
    """
    keys = list(keys)
    w = _wide_counts(confusion, keys)
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    total = tn + fp + fn + tp
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1_1 = _safe(2 * p1 * r1, p1 + r1)
    f1_0 = _safe(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _safe(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _safe(p0 * s0 + p1 * s1, total), _safe(r0 * s0 + r1 * s1, total),
            _safe(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return w.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")


def positive_class_metrics(confusion: DataFrame, keys: Sequence[str] = (),
                           digits: int | None = 4) -> DataFrame:
    """Cheater-class precision, recall and F1, 0 on a zero divisor, rounded halves to even.

    ``digits=None`` leaves them unrounded.
    """
    keys = list(keys)
    w = _wide_counts(confusion, keys)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p = _safe(tp, tp + fp)
    r = _safe(tp, tp + fn)
    f = _safe(2 * p * r, p + r)
    if digits is not None:
        p, r, f = F.bround(p, digits), F.bround(r, digits), F.bround(f, digits)
    return w.select(*keys, p.alias("precision"), r.alias("recall"), f.alias("f1"))


def score_points(scored: DataFrame, keys: Sequence[str] = (), score: str = "score",
                 label: str = "label") -> DataFrame:
    """One row per distinct score (per group), descending order made explicit.

    Returns ``keys..., score, pos, neg, tp, fp, idx, P, N`` where ``tp``/``fp``
    count positives/negatives scoring at least ``score``, ``idx`` is the 0-based
    position in descending score order and ``P``/``N`` are the group's totals.
    """
    keys = list(keys)
    counts = scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.lit(1).alias("one"))
    cum = running_totals_desc(counts, "score", ["pos", "neg", "one"], keys)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    out = with_group_row(cum, totals, keys)
    return out.select(*keys, "score", F.col("pos").cast("long").alias("pos"),
                      F.col("neg").cast("long").alias("neg"),
                      F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp"),
                      (F.col("cum_one") - 1).cast("long").alias("idx"),
                      F.col("P").cast("long").alias("P"), F.col("N").cast("long").alias("N"))


def roc_curve(points: DataFrame, keys: Sequence[str] = (), drop_intermediate: bool = True) -> DataFrame:
    """ROC points (fpr, tpr) at each distinct score, then a leading (0, 0) point.

    An interior point is dropped when the step into it equals the step out of
    it in both counts; the next point is found by joining on ``idx + 1``.
    """
    keys = list(keys)
    pts = points
    if drop_intermediate:
        nxt = points.select(*keys, (F.col("idx") - 1).alias("idx"),
                            F.col("pos").alias("_npos"), F.col("neg").alias("_nneg"))
        pts = points.join(nxt, keys + ["idx"], "left")
        last = F.col("_npos").isNull()
        keep = (F.col("idx") == 0) | last | (F.col("pos") != F.col("_npos")) | (F.col("neg") != F.col("_nneg"))
        pts = pts.where(keep).withColumn("_k", F.lit(1))
        pts = running_totals_desc(pts.select(*keys, "score", "tp", "fp", "P", "N", "_k"),
                                  "score", ["_k"], keys)
        pts = pts.withColumn("point", F.col("cum__k").cast("int"))
    else:
        pts = pts.withColumn("point", (F.col("idx") + 1).cast("int"))

    def rate(c: str, d: str):
        return F.when((F.col("P") > 0) & (F.col("N") > 0), F.col(c) / F.col(d))

    body = pts.select(*keys, "point", F.col("score").cast("double").alias("threshold"),
                      rate("fp", "N").alias("fpr"), rate("tp", "P").alias("tpr"))
    first_src = points.where(F.col("idx") == 0).select(*keys, "P", "N")
    first = first_src.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                             F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                             F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr"))
    return first.unionByName(body)


def roc_auc(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Area under ROC: P(positive outranks negative), ties counting one half."""
    keys = list(keys)
    pairs = F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0)
    aggs = [F.sum(pairs).alias("_pairs"), F.first("P").alias("positives"), F.first("N").alias("negatives")]
    a = points.groupBy(*keys).agg(*aggs) if keys else points.agg(*aggs)
    return a.select(*keys, F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                  F.col("_pairs") / (F.col("positives") * F.col("negatives")))
                    .alias("auc"), "positives", "negatives")


def pr_curve(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at each distinct score plus the (recall 0, precision 1) end point."""
    keys = list(keys)
    base = F.col("P") / (F.col("P") + F.col("N"))
    body = points.select(*keys, F.col("score").cast("double").alias("threshold"),
                         (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                         F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"),
                         base.alias("baseline"))
    end = points.where(F.col("idx") == 0).select(
        *keys, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"), base.alias("baseline"))
    return body.unionByName(end)


def average_precision(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Step-sum average precision: sum of recall increments times precision."""
    keys = list(keys)
    term = F.try_divide("pos", "P") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    aggs = [F.sum(term).alias("_ap"), F.first("P").alias("_P")]
    a = points.groupBy(*keys).agg(*aggs) if keys else points.agg(*aggs)
    return a.select(*keys, F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def threshold_sweep(scored: DataFrame, cutoffs: Sequence[float], keys: Sequence[str] = (),
                    score: str = "score", label: str = "label", cutoff_type: str = "double",
                    recall_target: float = 0.95, fpr_target: float = 0.05) -> DataFrame:
    """Queue size, precision, recall and FPR at each cut-off (flag when score >= cut-off).

    All cut-offs are counted in one aggregation pass of conditional counts.
    """
    keys = list(keys)
    s, y = F.col(score), F.col(label)
    aggs = [F.count_if(y == 1).alias("_P"), F.count_if(y == 0).alias("_N")]
    for i, c in enumerate(cutoffs):
        aggs += [F.count_if(s >= F.lit(c)).alias(f"_q{i}"),
                 F.count_if((s >= F.lit(c)) & (y == 1)).alias(f"_tp{i}"),
                 F.count_if((s >= F.lit(c)) & (y == 0)).alias(f"_fp{i}")]
    a = scored.groupBy(*keys).agg(*aggs) if keys else scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).cast(cutoff_type).alias("cutoff"), F.col(f"_q{i}").alias("q"),
                              F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp"))
                     for i, c in enumerate(cutoffs)])
    x = a.select(*keys, "_P", "_N", F.explode(rows).alias("_r")).select(*keys, "_P", "_N", "_r.*")
    recall = F.when(F.col("_P") > 0, F.col("tp") / F.col("_P"))
    fpr = F.when(F.col("_N") > 0, F.col("fp") / F.col("_N"))
    out = x.select(*keys, "cutoff", F.col("q").cast("long").alias("queue_size"),
                   F.when(F.col("q") > 0, F.col("tp") / F.col("q")).otherwise(0.0).alias("precision"),
                   recall.alias("recall"), fpr.alias("fpr"))
    meets = F.coalesce((F.col("recall") > recall_target) & (F.col("fpr") < fpr_target), F.lit(False))
    return out.withColumn("meets_target", meets)
