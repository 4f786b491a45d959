"""Near-duplicate classes of documents by exact Jaccard similarity of word shingles."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import set_join as J
from gamepulse.llm import word_sets as W
from gamepulse.llm.tables import read, small, store, stored_alone


def _described(docs: DataFrame, ranks, words: int, percent: int) -> DataFrame:
    def describe(batches):
        for batch in batches:
            texts = W.text_bytes(batch.column(1))
            for start, part in W.slices(texts):
                columns = W.described_sets(*W.ordered_sets(*W.shingles(words)(part), ranks.value), percent)
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(start, len(part)), **columns})

    return docs.mapInArrow(describe, f"id long, {W.DESCRIBED}")


def _tokens(docs: DataFrame, ids: DataFrame, ranks, words: int) -> DataFrame:
    """Whole shingle sets of the documents in ``ids``."""

    def split(batches):
        for batch in batches:
            for start, part in W.slices(W.text_bytes(batch.column(1))):
                sets = W.ordered_sets(*W.shingles(words)(part), ranks.value)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), W.lists(*sets)], ["id", "tokens"])

    return docs.join(small(ids), "id", "left_semi").mapInArrow(split, "id long, tokens array<long>")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words (ASCII letters in lower
    case); a shorter text is one run. Documents link when the Jaccard similarity of
    their sets is at least ``percent``; ``component_id`` is the smallest id that links
    reach. Null, empty and blank texts have an empty set and stay alone. Rows under one
    id count as one document; rows without an id come back with a null component.

    Equal sets are joined first. Then every document that shares a rare token with others
    is compared with the most typical one of them. Only documents that this leaves apart
    are compared with each other, so that a group of many copies needs few comparisons.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranks = spark.sparkContext.broadcast(W.rarity(texts.select("text"), W.shingles(words)))
    described = store(_described(texts, ranks, words, percent))
    sets = J.distinct_sets(described)
    rarest = F.shiftrightunsigned(F.element_at("prefix", 1), int(W.LOW_BITS)).cast("int")
    rows = J.shared_prefix_tokens(described, sets, rarest.alias("rarest"))

    def links(pairs: DataFrame) -> DataFrame:
        return store(J.verified(pairs, store(_tokens(texts, J.members(pairs), ranks, words)), percent))

    typical = F.max(F.struct("rarest", -F.col("id"), "id", "n", "position")).alias("row")
    centres = rows.groupBy("token").agg(typical).select("token", "row.id", "row.n", "row.position")
    first_pairs = store(J.candidates(rows, centres, described, percent, F.lit(True)))
    found = links(first_pairs)

    grouped = (rows.join(J.components(found), "id", "left")
               .withColumn("group", F.coalesce("component", "id")).drop("component"))
    main = (grouped.groupBy("token", "group").count().groupBy("token")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("token", "main"))
    apart = store(grouped.join(main, "token"))
    rest = (J.candidates(apart.where("group != main"), apart, described, percent, F.expr("l.group != r.group"))
            .join(first_pairs, ["a", "b"], "left_anti"))
    found = found.unionByName(links(store(rest)))

    classes = (sets.select("n", "sum1", "sum2", "id").join(J.components(found), "id", "left")
               .select("n", "sum1", "sum2", F.coalesce("component", "id").alias("component_id")))
    return (described.select("id", "n", "sum1", "sum2").join(classes, ["n", "sum1", "sum2"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate class.

    Rows without a ``doc_id`` stay.
    """
    gone = stored_alone(docs.sparkSession, lambda: near_duplicate_classes(docs, words, percent)
                        .where("component_id != doc_id").select("doc_id").distinct())
    return docs.join(small(gone), "doc_id", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: runs of four words, similarity 0.85."""
    return near_duplicate_classes(read(spark, root, "documents"), words=4, percent=85)
