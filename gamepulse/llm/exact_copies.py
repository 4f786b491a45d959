"""Groups of documents with equal texts, found by sorting the texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.tables import read, small, store

#: Leading characters that, with the digest, order texts across partitions.
HEAD_CHARS = 16


def _runs(keep_largest: bool):
    """Compare each text with its neighbour; describe the run of equal texts it is in."""
    choose = max if keep_largest else min

    def runs(batches):
        ids, digest, text, first = [], None, None, True

        def closed(edge: bool) -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            n, keep = len(ids), choose(known) if known else None
            return pa.RecordBatch.from_pydict(
                {"id": pa.array(ids, pa.int64()), "digest": pa.array([digest] * n, pa.binary()),
                 "keep_id": pa.array([keep] * n, pa.int64()), "group_size": pa.array([n] * n, pa.int64()),
                 "edge": pa.array([edge] * n, pa.bool_())})

        done, rows = [], 0
        for batch in batches:
            for i, d, t in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "text"))):
                if ids and t != text:
                    done.append(closed(first))
                    rows += len(ids)
                    ids, first = [], False
                    if rows >= 10_000:
                        yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                        done, rows = [], 0
                ids.append(i)
                digest, text = d, t
        if ids:
            done.append(closed(True))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()

    return runs


def exact_copies(docs: DataFrame, keep: str = "smallest", normalized=None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are, after ``normalized`` (a function of a column) if
    given; null counts as empty. ``keep`` says whether the row with the smallest or the
    largest id stays. Rows under one id stay or go together. Rows without an id go, unless
    the whole group has none.

    Rows are range-partitioned and sorted by text, so that equal texts are neighbours. The id
    is part of the order, which lets a very large group spread over several partitions; the
    at most two runs per partition that touch its ends are then added up.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_column), F.lit(""))
    text = normalized(text) if normalized else text
    order = ["head", "digest", "id"]
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
               .select("id", "text", F.substring("text", 1, HEAD_CHARS).alias("head"),
                       F.unhex(F.sha2("text", 256)).alias("digest"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    runs = store(ordered.select("id", "digest", "text").mapInArrow(
        _runs(keep == "largest"), "id long, digest binary, keep_id long, group_size long, edge boolean"))
    best = F.max if keep == "largest" else F.min
    ends = store(runs.where("edge").groupBy("digest").agg(best("keep_id").alias("whole_keep"), F.count("*").alias("whole_size")))
    keep_id, size = F.coalesce("whole_keep", "keep_id"), F.coalesce("whole_size", "group_size")
    return (runs.join(small(ends), "digest", "left")
            .select(F.col("id").alias(id_column), keep_id.alias("keep_id"), size.alias("group_size"),
                    F.coalesce(F.col("id") == keep_id, keep_id.isNull()).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, the latest of each group staying."""
    return exact_copies(read(spark, root, "documents"), keep="largest")
