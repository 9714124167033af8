"""Small relational operators: typed projection to a table spec, filtered counts, previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import bounded_text, narrow_decimal, narrow_short
from cadenza.schema import TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select ``spec``'s columns in order, narrowed to its types; overflow raises.

    Decimals round half away from zero, smallints and decimals that do not fit raise, and
    strings longer than the spec's length limit raise instead of being truncated.
    """
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = narrow_decimal(c, f.dataType.precision, f.dataType.scale, f.name)
        elif isinstance(f.dataType, T.ShortType):
            c = narrow_short(c, f.name)
        elif f.name in spec.max_length:
            c = bounded_text(c, spec.max_length[f.name], f.name)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def count_rows(df: DataFrame, condition: Column | None = None, name: str = "rows") -> DataFrame:
    """One row with the number of rows meeting ``condition`` (all rows when None)."""
    counted = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(counted.cast("long").alias(name))


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """Up to ``n`` unchanged rows; ordered by ``order`` for a repeatable pick."""
    return (df.orderBy(*order) if order else df).limit(n)


def bag_difference(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of two tables with their copies in each: ``columns``, ``in_left``, ``in_right``.

    NULL equals NULL. Counts are combined in each task before the shuffle, so a row that fills much of a
    table costs no more than others.
    """
    both = (left.select(*columns, F.lit(1).alias("in_left"), F.lit(0).alias("in_right"))
            .unionByName(right.select(*columns, F.lit(0).alias("in_left"), F.lit(1).alias("in_right"))))
    return both.groupBy(*columns).agg(F.sum("in_left").alias("in_left"), F.sum("in_right").alias("in_right"))
