"""Small helpers that the corpus operators share: Arrow batches, names and data volume."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Rows that an operator works on at a time inside a task; bounds its Python memory.
SLICE_ROWS = 512


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of a column, null as the empty string."""
    return [t or "" for t in column.to_pylist()]


def append_columns(df: DataFrame, source: str, fields: list[StructField],
                   compute: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Add ``fields`` to every row, computed from column ``source`` in Arrow batches.

    ``compute()`` runs once per task and returns the function that maps a slice of the source
    column to one array per field. Columns of ``df`` that have a new field's name are replaced.
    """
    position = df.columns.index(source)
    new = {f.name.lower() for f in fields}
    kept = [k for k, c in enumerate(df.columns) if c.lower() not in new]
    names = [df.columns[k] for k in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = compute()
        for batch in slices(batches):
            columns = [batch.column(k) for k in kept]
            yield pa.RecordBatch.from_arrays(columns + apply(batch.column(position)), names=names)

    return df.mapInArrow(run, StructType([df.schema.fields[k] for k in kept] + fields))


def partitions_for(df: DataFrame, column: str, megabytes: int) -> int:
    """How many partitions hold ``megabytes`` of ``column`` each, from an exact sum."""
    size = df.select(F.sum(F.octet_length(F.col(column)).cast("long"))).first()[0] or 0
    return max(1, -(-size // (megabytes * 1_000_000)))


def bounded_sample(values: DataFrame, most: int) -> DataFrame:
    """About ``most`` distinct rows, never more, chosen by their hashes; all of a small table.

    Only chosen rows leave their tasks. For models and cost estimates, never for results.
    """
    every = max(1, values.count() // most)
    chosen = values.filter(F.pmod(F.xxhash64(*values.columns), F.lit(every)) == 0).distinct()
    return chosen.orderBy(F.xxhash64(*values.columns), *values.columns).limit(most)
