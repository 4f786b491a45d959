"""Reading inputs and storing intermediate results of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root

#: Rows up to which a counted side of a join may be broadcast (a few dozen bytes each).
BROADCAST_ROWS = 1_000_000
#: Folders written since the innermost ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps restart from these files if executors are lost, and the planner
    knows the size of what was written. The shuffle files behind ``df`` go at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``make`` returns, then delete the tables that were stored on the way to it."""
    steps: list[str] = []
    outer = _written.set(steps)
    try:
        result = make()
    finally:
        _written.reset(outer)
    result = store(result)
    for path in steps:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow ``df`` for broadcast if it has at most ``rows`` rows.

    Larger ones stay as they are and meet the other side in a shuffled join.
    """
    return F.broadcast(df) if df.count() <= rows else df
