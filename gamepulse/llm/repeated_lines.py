"""Removal of lines that repeat earlier lines, exactly or nearly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import set_join as J
from gamepulse.llm import word_sets as W
from gamepulse.llm.tables import BROADCAST_ROWS, read, small, store, stored_alone

_LINE = "id struct<doc_id: long, line: int>"


def _described(texts: DataFrame, ranks, words: int, least: int, percent: int) -> DataFrame:
    """Sizes, sums, parity and packed keys of the lines with at least ``least`` distinct tokens."""

    def describe(batches):
        for batch in batches:
            for start, part in W.slices(W.text_bytes(batch.column(1))):
                lines = [t.split(b"\n") for t in part]
                counts = [len(x) for x in lines]
                bounds, tokens = W.ordered_sets(*W.shingles(words)([line for x in lines for line in x]), ranks.value)
                n = np.diff(bounds)
                keep = n >= least
                ids = pa.StructArray.from_arrays(
                    [pa.array(np.repeat(batch.column(0).slice(start, len(part)).to_numpy(), counts)[keep]),
                     pa.array(np.concatenate([np.arange(c, dtype=np.int32) for c in counts])[keep])], ["doc_id", "line"])
                sets = W.described_sets(np.concatenate(([0], np.cumsum(n[keep]))), tokens[np.repeat(keep, n)], percent, paired=True)
                yield pa.RecordBatch.from_pydict(
                    {"id": ids, "n": sets["n"], "sum1": sets["sum1"], "sum2": sets["sum2"], "odd1": sets["bits1"] ^ sets["bits2"],
                     "odd2": sets["bits3"] ^ sets["bits4"], "keys": W.packed(sets["prefix"])})

    return texts.mapInArrow(describe, f"{_LINE}, n long, sum1 long, sum2 long, odd1 long, odd2 long, keys binary")


def _tokens(texts: DataFrame, ids: DataFrame, ranks, words: int) -> DataFrame:
    """Whole token sets of the lines in ``ids``."""

    def split(batches):
        for batch in batches:
            for start, part in W.slices(W.text_bytes(batch.column(1))):
                found = []
                for doc_id, text, wanted in zip(batch.column(0).slice(start).to_pylist(), part, batch.column(2).slice(start).to_pylist()):
                    lines = text.split(b"\n")
                    found += [((doc_id, k), lines[k]) for k in wanted if k < len(lines)]
                if found:
                    ids, lines = zip(*found)
                    ids = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*ids), (pa.int64(), pa.int32()))], ["doc_id", "line"])
                    sets = W.ordered_sets(*W.shingles(words)(list(lines)), ranks.value)
                    yield pa.RecordBatch.from_arrays([ids, W.lists(*sets)], ["id", "tokens"])

    wanted = store(ids.groupBy("id.doc_id").agg(F.collect_list("id.line").alias("lines")))
    return texts.join(small(wanted), "doc_id").select("doc_id", "text", "lines").mapInArrow(split, f"{_LINE}, tokens array<long>")


def repeated_lines(docs: DataFrame, percent: int = 80, words: int = 1, least: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines (``doc_id``, ``line`` from 0) that match an earlier line.

    Lines are ordered by document id, then position. A line's tokens are its distinct runs
    of ``words`` words. Lines are compared if they share rare tokens that are neighbours in
    both when sorted by rarity, as single words would be shared by too many lines.
    Two lines match when the Jaccard similarity of their tokens is at least ``percent``; of
    each matching pair the later line is returned. Lines with fewer than ``least`` tokens
    take no part, so blank lines always stay; nor do texts that are null or have no id. Rows
    under one id count as one document.
    """
    spark = docs.sparkSession
    texts = (docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")))
    ranks = spark.sparkContext.broadcast(W.rarity(texts.select("text"), W.shingles(words)))
    described = store(_described(texts, ranks, words, least, percent))
    shared = J.shared_keys(described, percent)
    sets = J.distinct_sets(described, "odd1", "odd2")
    keyed = store(sets.join(shared, "sum1").select("id", "n", "odd1", "odd2", "in_two", "in_more"))
    rows = keyed.select("id", "n", "odd1", "odd2", F.explode(F.concat("in_two", "in_more")).alias("token"))

    def later(pairs: DataFrame) -> DataFrame:
        """Later line of each verified pair."""
        tokens = store(_tokens(texts, J.members(pairs), ranks, words))
        return store(J.verified(pairs, tokens, percent).select(F.col("a").alias("id")).distinct())

    first = rows.groupBy("token").agg(F.min(F.struct("id", "n", "odd1", "odd2")).alias("row")).select("token", "row.*")
    first_pairs = store(J.later_candidates(rows, first, percent, F.lit(True)))
    matched = later(first_pairs)
    # Keys that only two sets have are done with: one of the two came first.
    unmatched = J.with_keys_before(keyed.join(small(matched), "id", "left_anti"))
    rest = (J.later_candidates(unmatched, J.with_keys_before(keyed), percent, J.meeting_first())
            .join(first_pairs, ["a", "b"], "left_anti"))
    matched = small(matched.unionByName(later(store(rest)))).withColumn("matched", F.lit(True))

    firsts = sets.select("n", "sum1", "sum2", F.col("id").alias("first")).join(
        matched.withColumnRenamed("id", "first"), "first", "left")
    return (described.select("id", "n", "sum1", "sum2").join(firsts, ["n", "sum1", "sum2"])
            .where("matched or id != first").select("id.doc_id", "id.line").distinct())


def drop_repeated_lines(docs: DataFrame, percent: int = 80, words: int = 1, least: int = 1) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, plus ``lines_removed``.

    ``n_chars``, where present, is counted anew. Null texts stay null. A column named
    ``lines_removed`` is replaced.
    """
    gone = stored_alone(docs.sparkSession, lambda: repeated_lines(docs, percent, words, least).groupBy("doc_id")
                        .agg(F.collect_list("line").alias("gone")).withColumnRenamed("doc_id", "gone_id"))
    if (gone.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_ROWS:
        gone = F.broadcast(gone)  # whole texts need no shuffle then
    row, old = F.col("row"), F.col("row.text")
    kept = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), old).otherwise(kept)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return (docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("gone_id"), "left")
            .select(*[new.get(c, row[c]).alias(c) for c in docs.columns if c != "lines_removed"],
                    F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that are at least 80% similar to an earlier line."""
    return drop_repeated_lines(read(spark, root, "documents"))
