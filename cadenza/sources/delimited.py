"""Headerless tab-separated export and positional bulk load.

Text values may hold tabs, newlines, backslashes and quotes, so fields are quoted when
needed with ``"`` doubled inside (RFC 4180 style), whitespace is never trimmed, and the
reader accepts quoted newlines. NULL is written as an empty field; an empty string comes
back as NULL, the one change the round trip allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_delimited(df: DataFrame, path: str) -> None:
    """Write rows as headerless tab-separated text files in folder ``path``."""
    writer = df.write.mode("errorifexists")
    for key, value in _OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("quoteAll", "false").option("escapeQuotes", "true").csv(path)


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text by position into ``schema``; malformed rows fail the load."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", "true")
    for key, value in _OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)
