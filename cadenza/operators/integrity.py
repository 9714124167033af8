"""Key constraints as distributed queries: primary keys, NOT NULL, foreign keys,
restricted deletes and cascaded key updates.

Parquet tables enforce none of these, so each is a query that returns the violating rows.
Child tables are aggregated to one row per distinct key value before they meet the parent,
so a key held by a third of the fact rows costs one partial count, not a skewed join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import format_timestamp
from cadenza.operators.joins import BroadcastLimit, join_bounded


def key_text(c: Column, dtype: T.DataType) -> Column:
    """A key value as text: timestamps to the second, other values as cast to string."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return format_timestamp(c)
    return c.cast("string")


def duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in more than one row, with their row counts."""
    counts = df.groupBy(F.col(key).alias("_cz_key")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.filter(F.col("_cz_key").isNull() | (F.col("occurrences") > 1))
    return bad.select(key_text(F.col("_cz_key"), df.schema[key].dataType).alias("key_value"),
                      "occurrences")


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """One row per table and key value that is NULL or repeated."""
    parts = [duplicate_or_null_keys(tables[name], key)
             .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
             for name, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(df: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``; ``missing`` lists them comma-separated in order."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.filter(any_null).select(F.col(id_column), missing.alias("missing"))


def orphan_keys(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values missing from the parent, with their child row counts."""
    child_keys = (child.filter(F.col(child_column).isNotNull())
                  .groupBy(F.col(child_column).alias("_cz_key"))
                  .agg(F.count(F.lit(1)).alias("child_rows")))
    parent_keys = parent.select(F.col(parent_column).alias("_cz_key"))
    orphans = child_keys.join(parent_keys, "_cz_key", "left_anti")
    return orphans.select(
        key_text(F.col("_cz_key"), child.schema[child_column].dataType).alias("key_value"),
        "child_rows")


def stored_keys(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Keys of new rows that the stored table already has.

    Only stored rows in the new keys' range are read: file statistics skip the rest, which is all
    of a table whose keys count up.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    near = stored.filter(F.col(key).between(low, high)) if low is not None else stored.limit(0)
    return batch.select(key).join(near.select(key), key, "left_semi")


def check_foreign_keys(tables: dict[str, DataFrame], relationships,
                       parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per relationship and orphaned child value; ``parents`` may differ from the tables."""
    parents = parents or tables
    parts = [orphan_keys(tables[r.child_table], r.child_column,
                         parents[r.parent_table], r.parent_column)
             .select(F.lit(r.name).alias("relationship"), "key_value", "child_rows")
             for r in relationships]
    return reduce(DataFrame.unionByName, parts)


def reference_counts(requested: DataFrame, key: str, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each requested key, how many rows of each child table reference it.

    Each child is first reduced to one count per distinct key (a partial aggregation), then
    joined to the requests.
    """
    out = requested
    for label, (child, column) in children.items():
        counts = (child.filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias(label)))
        out = out.join(counts, key, "left").withColumn(label, F.coalesce(F.col(label), F.lit(0)).cast("long"))
    return out


def delete_restrict(parent: DataFrame, parent_key: str, doomed: DataFrame,
                    children: dict[str, tuple[DataFrame, str]],
                    limit: BroadcastLimit = BroadcastLimit()) -> tuple[DataFrame, DataFrame, bool]:
    """Delete parent rows all-or-nothing, refusing while any doomed key is still referenced.

    ``doomed`` has one column named ``parent_key``. Returns ``(report, new_parent, applied)``:
    the report has one row per distinct doomed key with ``exists``, one count per child,
    ``blocked`` and ``deleted``.
    """
    requested = doomed.select(parent_key).distinct()
    exists = parent.select(F.col(parent_key), F.lit(True).alias("exists")).dropDuplicates([parent_key])
    report = requested.join(exists, parent_key, "left").withColumn(
        "exists", F.coalesce(F.col("exists"), F.lit(False)))
    report = reference_counts(report, parent_key, children)
    referenced = reduce(lambda a, b: a + b, [F.col(label) for label in children])
    report = report.withColumn("blocked", F.col("exists") & (referenced > 0))
    any_blocked = report.filter(F.col("blocked")).limit(1).count() > 0
    report = report.withColumn("deleted", F.col("exists") & F.lit(not any_blocked))
    if any_blocked:
        return report, parent, False
    doomed_keys = report.filter(F.col("deleted")).select(parent_key)
    new_parent = join_bounded(parent, doomed_keys, parent_key, "left_anti", limit)
    return report, new_parent, True


def remap_column(df: DataFrame, column: str, key_map: DataFrame,
                 limit: BroadcastLimit = BroadcastLimit()) -> DataFrame:
    """Replace ``column`` values found in ``key_map(old_key, new_key)``; others stay.

    The map is broadcast when its size is proven small; otherwise a shuffle join is used.
    """
    m = key_map.select(F.col("old_key").alias("_cz_old"), F.col("new_key").alias("_cz_new"))
    joined = join_bounded(df, m, df[column] == m["_cz_old"], "left", limit)
    return joined.withColumn(column, F.coalesce(F.col("_cz_new"), F.col(column))).select(*df.columns)


def update_cascade(tables: dict[str, DataFrame], parent: str, parent_key: str,
                   key_map: DataFrame, children: dict[str, str],
                   limit: BroadcastLimit = BroadcastLimit()) -> dict[str, DataFrame]:
    """Change parent keys by ``key_map(old_key, new_key)`` and rewrite every referencing column.

    ``children`` maps each child table name to its referencing column. Returns the new
    contents of the parent and of every child table.
    """
    out = {parent: remap_column(tables[parent], parent_key, key_map, limit)}
    for name, column in children.items():
        out[name] = remap_column(tables[name], column, key_map, limit)
    return out
