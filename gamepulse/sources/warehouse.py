"""Derived-table storage: namespaces, atomic table replacement and CSV export.

A table lives at ``<root>/<layer>.db/<name>/<version>``. Each rebuild writes a
fresh version folder; Spark's job commit writes ``_SUCCESS`` only after every
file is in place, and readers resolve the newest committed version, so a reader
sees the old table or the new one and never a half-written state. The catalog
entry ``<layer>.<name>`` is re-pointed after the commit for SQL users.

The root is the session's ``spark.gamepulse.warehouse`` setting, else Spark's
``spark.sql.warehouse.dir``; both name shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableMissing(LookupError):
    """Raised when a derived table has no committed version yet."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("spark.gamepulse.warehouse", None) \
            or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/")

    # -- file system -------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return p.getFileSystem(conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        return "\n".join(r.value for r in self.spark.read.text(path).collect())

    # -- layout ------------------------------------------------------------------------
    def layer_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}.db"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.layer_dir(layer)}/{name}"

    def create_layers(self, *layers: str) -> None:
        """Create the namespaces (catalog databases) if missing."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.layer_dir(layer)}'")

    @staticmethod
    def new_version() -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{now}_{uuid.uuid4().hex[:8]}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed version folders, oldest first."""
        base = self.table_dir(layer, name)
        return [v for v in self.list_dirs(base)
                if v.startswith("v") and self.exists(f"{base}/{v}/_SUCCESS")]

    def current_path(self, layer: str, name: str) -> str | None:
        vs = self.versions(layer, name)
        return f"{self.table_dir(layer, name)}/{vs[-1]}" if vs else None

    # -- tables ------------------------------------------------------------------------
    def replace_table(self, df: DataFrame, layer: str, name: str,
                      partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
                      version: str | None = None) -> str:
        """Write ``df`` as a new committed version of ``layer.name`` and publish it.

        ``partition_by`` lays files out by those columns (filters on them prune
        folders); ``sort_within`` sorts rows inside each file so Parquet min/max
        statistics skip row groups on those columns too.
        """
        self.create_layers(layer)
        path = f"{self.table_dir(layer, name)}/{version or self.new_version()}"
        out = df
        if partition_by:
            # Rebalance lets adaptive execution split a heavy partition value across
            # several tasks (several files) and merge light ones, instead of one task
            # per value as a plain hash repartition would give.
            out = out.hint("rebalance", *partition_by)
        if partition_by or sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._publish(layer, name, path)
        return path

    def _publish(self, layer: str, name: str, path: str) -> None:
        # One statement, so SQL readers see the old version or the new one.
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{path}`")

    def read_table(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the newest committed version of a derived table."""
        path = self.current_path(layer, name)
        if path is None:
            raise TableMissing(f"table {layer}.{name} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def has_table(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              single_file: bool = True) -> str:
    """Export CSV with a header (no index column) as a new version under ``path``.

    Each export lands in a fresh ``<path>/<version>`` folder and supersedes the
    earlier ones (readers take the newest committed version, see
    :func:`latest_export`); nothing already under ``path`` is touched.
    ``single_file`` gathers the rows into one file for report-sized tables (one
    row per day); larger exports (one row per player) keep one file per task,
    each with its own header. Returns the version folder.
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    target = f"{path.rstrip('/')}/{Warehouse.new_version()}"
    (out.write.mode("errorifexists").option("header", True)
        .option("emptyValue", "").option("nullValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(target))
    return target


def latest_export(spark: SparkSession, path: str) -> str | None:
    """The newest committed export version under ``path`` (None if there is none)."""
    wh = Warehouse(spark, path)
    versions = [v for v in wh.list_dirs(path) if v.startswith("v") and wh.exists(f"{path}/{v}/_SUCCESS")]
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a declared schema; empty fields are null, bad rows fail the read."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("nullValue", "").option("emptyValue", "").csv(path))
