"""Ranked search: the best documents for each query text, exactly, without scoring them all.

Every posting list is cut into blocks of similar documents. A block's summary has the highest
weight of each term among its documents, so the sum of a query's terms there bounds every score
in the block. Blocks whose bound stays below a score that enough documents are known to reach
are skipped; nothing else is.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.tables import read, small, store

#: Runs of ASCII characters that are neither letters nor digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of one block, about.
BLOCK_DOCUMENTS = 256
MOST_BITS = 40
#: Queries that a cluster of documents is compared with in one row.
QUERIES_TOGETHER = 1_000


def terms(text: Column) -> Column:
    """Terms of a text in order, with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, SEPARATORS), lambda t: t != "")


def weighted_postings(docs: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (``doc_id``, ``term_id``, ``weight``) for the documents that hold a term of ``vocabulary``.

    A weight grows with the term's rarity and its uses in the document, and falls with the
    document's length against the average. Rows under one id count as one document; rows
    without an id count for nothing.
    """
    split = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), terms(F.col(text_column)).alias("terms"))
    lengths = store(split.select("doc_id", F.size("terms").cast("long").alias("n")).groupBy("doc_id").agg(F.sum("n").alias("n")).where("n > 0"))
    uses = store(split.select("doc_id", F.explode("terms").alias("term")).join(small(vocabulary), "term")
                 .groupBy("doc_id", "term_id").agg(F.count("*").alias("uses")))
    total = lengths.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    held = F.col("documents_with").cast("double")
    rarity = store(uses.groupBy("term_id").agg(F.count("*").alias("documents_with")).select(
        "term_id", F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2 * held + 1))).alias("rarity")))
    length = f"(50 + (50 * n * {total.documents}L) div {total.terms or 1}L)"
    weight = F.expr(f"rarity * ((1000000000L * uses) div (1000 * uses + 20 * {length}))")
    return (uses.join(small(rarity), "term_id").join(lengths, "doc_id")
            .select("doc_id", "term_id", weight.alias("weight")).where("weight > 0"))


def clusters(postings: DataFrame, documents: int, size: int = BLOCK_DOCUMENTS) -> DataFrame:
    """A ``cluster`` of about ``size`` similar documents for every document in ``postings``.

    Random planes through the space of terms halve the documents until the parts are small;
    similar documents lie on the same side of most. Parts that stay crowded, such as those of
    many copies, are dealt out evenly.
    """
    bits = min(MOST_BITS, max(0, math.ceil(math.log2(max(documents, 1) / size))))
    side = [F.sum(F.when(F.getbit(F.xxhash64("term_id"), F.lit(k)) == 1, F.col("weight")).otherwise(-F.col("weight"))) > 0
            for k in range(bits)]
    code = sum((s.cast("long") * (1 << k) for k, s in enumerate(side)), F.lit(0).cast("long"))
    coded = store(postings.groupBy("doc_id").agg(code.alias("code")))
    crowded = store(coded.groupBy("code").agg(F.ceil(F.count("*") / size).alias("parts")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return coded.join(small(crowded), "code").select("doc_id", F.xxhash64("code", part).alias("cluster"))


def search(docs: DataFrame, queries: DataFrame, limit: int = 50, id_column: str = "doc_id", text_column: str = "text",
           query_column: str = "item_id", query_text: str = "text", size: int = BLOCK_DOCUMENTS) -> DataFrame:
    """The ``limit`` highest-scoring documents of each query: query id, ``rank``, ``doc_id``, ``score``.

    A score sums the document's weights of the query's distinct terms. Equal scores rank by
    document id. Documents without any of the terms, and queries without terms or id, have no
    rows. Rows under one query id count as one query.
    """
    wanted = store(queries.where(F.col(query_column).isNotNull()).select(
        F.col(query_column).alias("item"), F.explode(terms(F.col(query_text))).alias("term")).distinct())
    vocabulary = store(wanted.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()))
    parts = -(-wanted.select("item").distinct().count() // QUERIES_TOGETHER) or 1
    wanted = store(wanted.join(vocabulary, "term").select("item", "term_id", F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part")))
    postings = store(weighted_postings(docs, vocabulary, id_column, text_column))
    grouped = clusters(postings, postings.select("doc_id").distinct().count(), size)
    blocks = store(postings.join(grouped, "doc_id").repartition("cluster").groupBy("cluster", "term_id").agg(
        F.max("weight").alias("highest"), F.collect_list(F.struct("doc_id", "weight")).alias("postings")))
    bounds = store(blocks.select("cluster", "term_id", "highest").join(small(wanted), "term_id")
                   .groupBy("cluster", "part", "item").agg(F.sum("highest").alias("bound")))
    by_term = store(wanted.groupBy("term_id", "part").agg(F.collect_list("item").alias("askers")))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def ranked(pairs: DataFrame, floors: DataFrame | None = None) -> DataFrame:
        """Best documents of each item among the clusters it is paired with."""
        chosen = store(pairs.groupBy("cluster", "part").agg(F.collect_list("item").alias("items")))
        scores = (blocks.drop("highest").repartition("cluster").join(small(chosen), "cluster").join(small(by_term), ["term_id", "part"])
                  .select("cluster", F.explode(F.array_intersect("items", "askers")).alias("item"), "postings")
                  .select("cluster", "item", F.inline("postings"))
                  .groupBy("cluster", "item", "doc_id").agg(F.sum("weight").alias("score")))
        if floors is not None:
            scores = scores.join(small(floors), "item", "left").where("floor is null or score >= floor").drop("floor")
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)

    first = bounds.groupBy("item").agg(F.max_by(F.struct("cluster", "part"), F.struct("bound", "cluster")).alias("c")).select("item", "c.*")
    floors = store(ranked(first).where(F.col("rank") == limit).select("item", F.col("score").alias("floor")))
    reached = bounds.join(small(floors), "item", "left").where("floor is null or bound >= floor")
    return ranked(reached, floors).select(F.col("item").alias(query_column), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
