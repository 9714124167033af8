"""Has a warehouse that grew by incremental loads drifted from what a full rebuild gives?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.relational import bag_difference
from cadenza.schema import STAR_TABLES
from cadenza.session import reliable_checkpoint


def compare_table(name: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Distinct rows of a star table and their copies, stored and rebuilt. Numbers of fact rows don't count."""
    columns = [c for c in STAR_TABLES[name].columns if c != "songplay_id"]
    return bag_difference(stored, rebuilt, columns).withColumnsRenamed({"in_left": "stored", "in_right": "rebuilt"})


def reconcile(stored: dict[str, DataFrame], rebuilt: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Row counts and differences of each table: ``table_name, stored_rows, rebuilt_rows, missing, extra``.

    Equal rows pair off one to one. ``missing`` rows are those that only the rebuilt table has, ``extra`` ones those that only
    the stored table has. With ``folder`` (a new one) they are written there, one subfolder a table, with their copies.
    """
    parts = []
    for name in STAR_TABLES:
        rows = reliable_checkpoint(compare_table(name, stored[name], rebuilt[name]), "difference")
        if folder:
            rows.filter("stored <> rebuilt").write.mode("errorifexists").parquet(f"{folder}/{name}")
        more = F.col("stored") - F.col("rebuilt")
        totals = {"stored_rows": F.col("stored"), "rebuilt_rows": F.col("rebuilt"),
                  "missing": F.greatest(-more, F.lit(0)), "extra": F.greatest(more, F.lit(0))}
        parts.append(rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(k) for k, c in totals.items()])
                     .select(F.lit(name).alias("table_name"), *totals))
    return reduce(DataFrame.unionByName, parts)
