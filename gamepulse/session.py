"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "gamepulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time zone so calendar dates of ``timestamp_ntz`` columns never
    shift, adaptive execution for runtime coalescing and skew-join splitting, and
    the UI off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse folder (also shared) holds a ``_checkpoints`` folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.gamepulse.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Target bytes of input per shuffle partition and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, root: str) -> int:
    """Total size of the files under a feed folder (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def size_for_input(spark: SparkSession, root: str, min_partitions: int = 8,
                   max_partitions: int = 100_000) -> int:
    """Size shuffles and scan splits from the input volume; returns the shuffle partitions set.

    One shuffle partition per ~256 MB of input keeps each reduce task's share
    well inside executor memory (Parquet inflates several-fold once decoded);
    adaptive execution then merges small partitions and splits skewed ones
    against the same advisory size.
    """
    parts = max(min_partitions, min(max_partitions, -(-input_bytes(spark, root) // PARTITION_BYTES)))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES // 2))
    return parts


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where several passes read the same intermediate; recomputation after an
    executor loss starts from the checkpoint files instead of the raw feeds.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
