"""Per-key row selection: first-wins deduplication, latest row, and rows tied for latest.

All of these are aggregations (``min_by`` / ``max_by`` over a struct) rather than windows,
so Spark combines partial results on the map side: a key that holds a third of the rows is
reduced to one row per input partition before the shuffle, instead of being sorted in one
task as a ``row_number()`` window would require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_cz_o{i}") for i, c in enumerate(cols)])


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The whole first row of each key by ``order`` (later rows never fill its NULLs)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), _order_struct(order)).alias("_cz_row"))
    return picked.select(*keys, *[F.col(f"_cz_row.{c}").alias(c) for c in others])


def last_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The whole last row of each key by ``order`` (the row with the greatest order value)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), _order_struct(order)).alias("_cz_row"))
    return picked.select(*keys, *[F.col(f"_cz_row.{c}").alias(c) for c in others])


def rows_at_max(df: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Every row whose ``by`` equals the greatest ``by`` of its key; ties all survive.

    The per-key maximum is a partial aggregation; the semi join then matches on
    ``(keys, by)``, so the rows of one busy key spread over many partitions by ``by``.
    """
    best = df.groupBy(*keys).agg(F.max(by).alias(by))
    return df.join(best, on=[*keys, by], how="left_semi").select(*df.columns)
