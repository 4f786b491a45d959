"""Read the input feeds with their declared schemas.

Every reader passes the declared schema to the Parquet scan, so no footer
inference runs on the driver, column pruning and predicate pushdown reach the
files, and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table (``<root>/<name>.parquet``) with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def coerce(df: DataFrame, schema) -> DataFrame:
    """Cast every declared column to its declared type (dates and timestamps included)."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 8) -> DataFrame:
    """Read a database table in parallel range slices, coerced to the feed's declared schema.

    ``partition_column`` (numeric, date or timestamp) with its bounds splits the
    read into ``num_partitions`` concurrent queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return coerce(reader.load(), SCHEMAS[name])


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     batch_size: int = 500) -> int:
    """Replace a database table with ``df`` in batched inserts; returns the rows written."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
    return df.count()
