"""Text-quality classifier learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.tables import read
from gamepulse.llm.word_sets import slices, text_bytes, words

#: Most documents of either kind that the classifier is fitted on.
FIT_ROWS = 20_000
_MARK = np.isin(np.arange(256), list(b"!?"))
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))


MEASURES = ("upper", "digits", "symbols", "marks", "bars", "repeats", "distinct", "word_length", "short", "line_words")


def text_measures(texts: list[bytes]) -> np.ndarray:
    """One row of ``MEASURES`` per text: shares of kinds of characters and of repeated words,
    and how long the words, the lines and the text are. They hold across languages."""
    if not texts:
        return np.zeros((0, len(MEASURES)))
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds, tokens = words(texts)

    def count(flags: np.ndarray, at: np.ndarray = ends) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[at[1:]] - total[at[:-1]]).astype(float)

    same = np.zeros(len(tokens), bool)
    same[1:] = tokens[1:] == tokens[:-1]
    same[bounds[:-1][np.diff(bounds) > 0]] = False
    distinct = np.array([len(np.unique(tokens[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    n = np.maximum(np.diff(bounds), 1).astype(float)
    chars = np.maximum(count((data & 0xC0) != 0x80) - 1, 1)
    upper, lines = count((data >= 65) & (data <= 90)), count(data == 10)
    letters = np.maximum(upper + count(((data >= 97) & (data <= 122)) | (data >= 0xC0)), 1)
    return np.column_stack([
        upper / letters, count((data >= 48) & (data <= 57)) / chars, count(_SYMBOL[data]) / chars, count(_MARK[data]) / n,
        count(data == ord("|")) / n, count(same, bounds) / n, np.log1p(distinct) / np.log1p(n),
        np.minimum(chars / n / 20, 2), 1 / np.sqrt(n), np.log1p(n / lines) / 8])


@dataclass(frozen=True)
class QualityModel:
    """Logistic model on standardised measures, bent so that extreme ones don't dominate."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def inputs(self, measures: np.ndarray) -> np.ndarray:
        z = (measures - self.mean) / self.scale
        return np.hstack([np.tanh(z / 2), np.tanh(z / 8), np.abs(np.tanh(z / 4))])

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good; null counts as empty."""
        parts = [self.inputs(text_measures(part)) @ self.weights for _, part in slices(text_bytes(column))]
        return _sigmoid(np.concatenate([np.zeros(0), *parts]) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                     steps: int = 500, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    The risk of negatives is that of all unlabelled rows less the positives' share of it.
    Where that estimate falls below zero, the step raises it again instead of lowering it
    further, which keeps the model from fitting noise.
    """
    w, m, v = (np.zeros(positive.shape[1] + 1) for _ in range(3))
    one = lambda x: np.hstack([x, np.ones((len(x), 1))])
    positive, unlabelled = one(positive), one(unlabelled)
    for step in range(1, steps + 1):
        fp, fu = positive @ w, unlabelled @ w
        as_negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        negative = unlabelled.T @ _sigmoid(fu) / len(fu) - prior * (positive.T @ _sigmoid(fp)) / len(fp)
        if as_negative >= 0:
            gradient = prior * (positive.T @ (_sigmoid(fp) - 1)) / len(fp) + negative
        else:
            gradient = -negative
        gradient += decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimated_prior(at_least: np.ndarray, positive: np.ndarray, unlabelled: int, cuts: np.ndarray) -> float:
    """Share of positives among all ``unlabelled`` rows.

    ``at_least`` counts those of them that score at least each of ``cuts``; ``positive`` holds
    the scores of known positives.

    Above any cut-off, the unlabelled rows hold at least the positives' share of rows there
    times the prior; the cut-off with the smallest ratio, widened by its sampling error,
    bounds the prior best.
    """
    p = np.array([(positive >= c).mean() for c in cuts])
    u = at_least / unlabelled
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(unlabelled))
    best = np.argmin((u + error) / p)
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def counts_from(texts: DataFrame, model: QualityModel, cuts: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all ``texts`` score at least each of the ascending ``cuts``, and how many there are."""
    def count(batches):
        found = np.zeros(len(cuts) + 1, int)
        for batch in batches:
            for _, part in slices(text_bytes(batch.column(0))):
                places = np.searchsorted(cuts, model.inputs(text_measures(part)) @ model.weights, side="right")
                found += np.bincount(places, minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "n"])

    rows = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(cuts) + 1, int)
    for row in rows:
        found[row.place] = row.n
    return found[::-1].cumsum()[::-1][1:], int(found.sum())


def fit_quality(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit a model from documents in ``trusted`` (good) and in ``unlabelled`` (unknown).

    Both hold a ``doc_id``. The weights are fitted on at most ``rows`` of either, those with
    the smallest hashes; the share of good documents is estimated from the scores of all
    unlabelled ones. Whole texts are measured. Without any of either, every text scores 1.
    """
    def measure(batches):
        for batch in batches:
            for _, part in slices(text_bytes(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in text_measures(part).T], MEASURES)

    samples = []
    for ids in (trusted, unlabelled):
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
        measures = texts.mapInArrow(measure, ", ".join(f"{m} double" for m in MEASURES)).toPandas()
        samples.append(measures.sort_values(list(MEASURES)).to_numpy(float))
    good, mixed = samples
    k = len(MEASURES)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(k), np.ones(k), np.zeros(3 * k), 40.0, 1.0)
    start = QualityModel(good.mean(0), good.std(0) + 0.01, np.zeros(3 * k), 0.0, 0.5)
    good, mixed = start.inputs(good), start.inputs(mixed)
    first, _ = fit_non_negative(good, mixed, start.prior)
    cuts = np.quantile(good @ first, np.linspace(0.0, 0.9, 91))
    every = docs if unlabelled is docs else docs.join(unlabelled.select("doc_id").distinct(), "doc_id", "left_semi")
    at_least, n = counts_from(every.select("text"), replace(start, weights=first), cuts)
    prior = estimated_prior(at_least, good @ first, n, cuts)
    weights, bias = fit_non_negative(good, mixed, prior)
    return replace(start, weights=weights, bias=bias, prior=prior)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def model_from_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on rows that are not held out: good labels are trusted, other labels stay unread."""
    seen = docs.where(~_held_out())
    return fit_quality(seen, labels.where(~_held_out() & (F.col("quality") == 1)), seen, rows)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning."""
    docs = read(spark, root, "documents")
    model = model_from_labels(docs, read(spark, root, "labels"))

    def score(batches):
        for batch in batches:
            scores = model.scores(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    held_out = F.coalesce(_held_out(), F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, "text").mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5."""
    model, text = model_from_labels(docs, labels), docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text)) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
