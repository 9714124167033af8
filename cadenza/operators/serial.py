"""Consecutive surrogate keys (1..N in a given order) without funnelling rows into one task.

A global ``row_number()`` window sends every row to a single partition. Instead we
range-partition and sort by the order key (``orderBy``), tag each row with
``monotonically_increasing_id()`` - which encodes the partition index in its upper bits and
the position inside the sorted partition in its lower 33 bits - and materialise that in the
shared checkpoint directory. A tiny table of per-partition counts (one row per partition, so
its size is bounded by the partition count) gives each partition its starting offset, and a
broadcast join adds it to the in-partition position.

The range partitioner's bounds are fixed once per job and the sort is total on the order key,
so a retried task sees the same rows in the same order; the Parquet lineage cut makes the
numbering survive the loss of executors afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import reliable_checkpoint

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def assign_serial(df: DataFrame, order: list[str | Column], name: str = "id",
                  start: int = 1) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` in ``order``.

    Rows that tie on ``order`` get distinct numbers in an unspecified but repeatable order.
    The result is backed by a Parquet lineage cut in the shared checkpoint folder, so the
    sort runs once.
    """
    tagged = reliable_checkpoint(
        df.orderBy(*order).withColumn("_cz_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_cz_mid"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_cz_part")).agg(F.count(F.lit(1)).alias("_cz_n"))
    offsets = counts.select(
        "_cz_part",
        F.coalesce(
            F.sum("_cz_n").over(Window.orderBy("_cz_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_cz_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_cz_part"), "inner")
    serial = (F.lit(start) + F.col("_cz_offset")
              + F.col("_cz_mid").bitwiseAND(F.lit(_POSITION_MASK))).cast("long")
    return numbered.select(serial.alias(name), *[F.col(c) for c in df.columns])


def continue_serial(df: DataFrame, order: list[str | Column], name: str,
                    after: int | None) -> DataFrame:
    """Number rows after an existing maximum key (``after``; ``None`` means start at 1)."""
    return assign_serial(df, order, name=name, start=(after or 0) + 1)
