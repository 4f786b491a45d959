"""Feeds as CSV files that keep every value exactly.

A header comes first, a null is an empty field and an empty text is two quotes. Quotes,
commas, line breaks, outer white space and fractions of a second survive both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_EXACT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
#: What the reader takes an empty field for, before it becomes null; a private character that no feed uses.
_NO_VALUE = "\ue000"


def write_csv_feed(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of CSV files."""
    df.write.options(**_EXACT, nullValue="", emptyValue='""').csv(path)


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with declared types; a line or header that breaks them fails the read."""
    return spark.read.schema(schema).options(**_EXACT, multiLine=True, nullValue=_NO_VALUE, emptyValue="", mode="FAILFAST",
                                             enforceSchema=False).csv(path)
