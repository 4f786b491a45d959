"""Stream sources, checkpoint locations and idempotent batch writes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gamepulse.session import checkpoint_root
from gamepulse.sources.schemas import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<name>*.parquet``, each a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (on local disk, snapshotted to the checkpoint)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def identity_key(*identity: str) -> str:
    return hashlib.sha1("|".join(identity).encode("utf-8")).hexdigest()[:16]


def output_for(warehouse_root: str, job: str, source_root: str) -> str:
    """Output folder of a streaming job over one source folder."""
    return f"{warehouse_root}/streaming/{job}/{identity_key(source_root)}"


def checkpoint_for(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable checkpoint folder per job and (input, output) identity.

    The same job over the same input and output resumes; a different output
    location starts its own progress.
    """
    return f"{checkpoint_root(spark)}/streams/{job}/{identity_key(*identity)}"


def run_available(query_writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop (a restartable batch run of a stream)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def write_batch_folder(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch as ``<table>/batch=<id>``; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def overwrite_partitions(df: DataFrame, table_path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (idempotent per key)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(table_path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
