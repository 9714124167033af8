"""Per-file user transforms: run a Python function over raw files to get staging rows.

This is the escape hatch for file formats the built-in staging does not cover. The function
receives one file's relative path and content and returns zero or more rows (tuples or dicts
matching ``schema``). Files are processed where they lie, in Arrow batches inside Python
workers (``mapInPandas``); nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FileTransform = Callable[[str, str], Iterable]


def apply_file_transform(files: DataFrame, fn: FileTransform, schema: T.StructType,
                         path_column: str = "path", body_column: str = "body") -> DataFrame:
    """Apply ``fn(path, body)`` to every file row and stack the rows it returns."""
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, body in zip(batch[path_column], batch[body_column]):
                for row in fn(path, body) or ():
                    out.append(row if isinstance(row, dict) else dict(zip(names, row)))
            yield pd.DataFrame(out, columns=names)

    return files.select(path_column, body_column).mapInPandas(run, schema)


def register_file_transform(spark: SparkSession, name: str, fn: FileTransform, schema: T.StructType) -> None:
    """Make ``fn(path, body)`` a table function for SQL statements.

    ``SELECT t.* FROM files, LATERAL name(path, body) AS t`` gives the same rows as :func:`apply_file_transform`.
    """

    class Transform:
        def eval(self, path: str, body: str) -> Iterator:
            for row in fn(path, body) or ():
                yield tuple(row[n] for n in names) if isinstance(row, dict) else tuple(row)

    names = schema.fieldNames()
    spark.udtf.register(name, F.udtf(Transform, returnType=schema))
