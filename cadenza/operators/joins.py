"""Joins whose broadcast side is size-checked, with a skew-safe shuffle path beyond the limit.

Spark's automatic broadcast relies on plan statistics that are often unknown for derived
data. Here a side is broadcast only after an exact count (and, for the catalog join, an
exact byte estimate) shows it fits; otherwise a shuffle join runs. For the catalog join the
shuffle path also salts the heavy-hitter keys of the play side, so one song holding a third
of all plays is split over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class BroadcastLimit:
    """Largest side, in rows and estimated bytes, that may be broadcast."""

    rows: int = DEFAULT_BROADCAST_ROWS
    bytes: int = DEFAULT_BROADCAST_BYTES


def fits_broadcast(df: DataFrame, limit: BroadcastLimit, text_columns: list[str] | None = None) -> bool:
    """Exact check that ``df`` fits ``limit``: its row count and the bytes of its text columns.

    Text columns default to every string column; fixed-width columns count 8 bytes each.
    """
    if text_columns is None:
        text_columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    text_columns = [c for c in text_columns if c in df.columns]
    fixed = len(df.columns) - len(text_columns)
    width = F.lit(8 * fixed + 16).cast("long")
    for c in text_columns:
        width = width + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    rows, size = stats["n"], stats["b"] or 0
    return rows <= limit.rows and size <= limit.bytes


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 limit: BroadcastLimit = BroadcastLimit(),
                 text_columns: list[str] | None = None) -> DataFrame:
    """Join, broadcasting ``small`` only when an exact size check shows it fits."""
    if fits_broadcast(small, limit, text_columns):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def without_ranges(rows: DataFrame, key: str, ranges: DataFrame, limit: BroadcastLimit = BroadcastLimit(),
                   block_bits: int = 20) -> DataFrame:
    """Rows whose whole-number ``key`` lies in none of the ranges ``first..last``.

    Ranges are cut into blocks of keys, so that rows meet only the ranges of their own block.
    """
    first, last = (F.shiftright(F.col(c), block_bits) for c in ("first", "last"))
    cut = ranges.select("first", "last", F.explode(F.sequence(first, last)).alias("block"))
    if fits_broadcast(cut, limit):
        cut = F.broadcast(cut)
    same = F.shiftright(rows[key], block_bits) == cut["block"]
    return rows.join(cut, same & rows[key].between(cut["first"], cut["last"]), "left_anti")


def salted_sides(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], salt_source: list[str],
                 buckets: int, hot_share: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of :func:`salted_equi_join` with their salt in column ``_cz_salt``."""
    hot_share = hot_share or 1.0 / (2 * buckets)
    total = left.count()
    threshold = max(1, int(total * hot_share))
    hot = (left.groupBy(*[F.col(k) for k in left_keys]).count()
           .filter(F.col("count") >= threshold)
           .select(*[F.col(lk).alias(rk) for lk, rk in zip(left_keys, right_keys)],
                   F.lit(True).alias("_cz_hot")))
    hot_left = hot.select(*[F.col(rk).alias(lk) for lk, rk in zip(left_keys, right_keys)], "_cz_hot")
    unmatched = F.greatest(*[F.col(k).isNull() for k in left_keys], F.lit(False))
    salted_left = (left.join(F.broadcast(hot_left), left_keys, "left")
                   .withColumn("_cz_salt",
                               F.when(F.col("_cz_hot") | unmatched,
                                      F.pmod(F.xxhash64(*[F.col(c) for c in salt_source]), F.lit(buckets)))
                               .otherwise(F.lit(0)))
                   .drop("_cz_hot"))
    salted_right = (right.join(F.broadcast(hot), right_keys, "left")
                    .withColumn("_cz_salt",
                                F.explode(F.when(F.col("_cz_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                          .otherwise(F.array(F.lit(0)))))
                    .drop("_cz_hot"))
    return salted_left, salted_right


def salted_equi_join(left: DataFrame, right: DataFrame, left_keys: list[str],
                     right_keys: list[str], salt_source: list[str], buckets: int,
                     hot_share: float | None = None, how: str = "inner") -> DataFrame:
    """Inner or left equi-join that splits the left side's heavy keys over ``buckets`` salts.

    Keys whose left-side count reaches ``hot_share`` of all left rows (default: one bucket's
    fair share, ``1 / (2 * buckets)``) are hot. At most ``1 / hot_share`` keys can be hot, so
    the hot-key table has a proven bound and is broadcast. Hot left rows take a salt from a
    deterministic hash of ``salt_source`` (stable across task retries); the matching right
    rows are replicated once per salt. Left rows with a NULL key match nothing, so they take a
    salt as well. Other keys join with salt 0.
    """
    salted_left, salted_right = salted_sides(left, right, left_keys, right_keys, salt_source, buckets, hot_share)
    cond: Column = F.lit(True)
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (salted_left[lk] == salted_right[rk])
    cond = cond & (salted_left["_cz_salt"] == salted_right["_cz_salt"])
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop(salted_left["_cz_salt"]).drop(salted_right["_cz_salt"])


def catalog_join(plays: DataFrame, catalog: DataFrame, play_keys: list[str],
                 catalog_keys: list[str], salt_source: list[str],
                 limit: BroadcastLimit = BroadcastLimit(), buckets: int | None = None,
                 how: str = "inner") -> DataFrame:
    """Inner (or left) equi-join of plays to catalog records; NULL keys never match.

    The catalog is broadcast when an exact size check allows it; otherwise the join
    shuffles both sides with the plays' heavy keys salted.
    """
    present: Column = F.lit(True)
    for k in catalog_keys:
        present = present & F.col(k).isNotNull()
    catalog = catalog.filter(present)
    text_cols = [f.name for f in catalog.schema.fields if f.dataType.simpleString() == "string"]
    if fits_broadcast(catalog, limit, text_cols):
        cond: Column = F.lit(True)
        for pk, ck in zip(play_keys, catalog_keys):
            cond = cond & (plays[pk] == catalog[ck])
        return plays.join(F.broadcast(catalog), cond, how)
    spark = plays.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return salted_equi_join(plays, catalog, play_keys, catalog_keys, salt_source, max(2, buckets),
                            how=how)


def store_for_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], salt_source: list[str],
                   left_table: str, right_table: str, buckets: int) -> None:
    """Write both sides of an equi-join as tables bucketed and sorted by their keys, heavy keys of the left side salted.

    :func:`join_stored` then joins them as often as needed without a shuffle. Both sides pay for one here, so this is for
    tables that are joined repeatedly.
    """
    sides = salted_sides(left, right, left_keys, right_keys, salt_source, max(2, buckets))
    for side, keys, table in zip(sides, (left_keys, right_keys), (left_table, right_table)):
        by = [*keys, "_cz_salt"]
        side = side.withColumn("_cz_salt", F.col("_cz_salt").cast("int"))
        (side.repartition(buckets, *by).write.format("parquet").bucketBy(buckets, *by).sortBy(*by)
         .mode("errorifexists").saveAsTable(table))


def join_stored(spark: SparkSession, left_table: str, right_table: str, left_keys: list[str], right_keys: list[str]) -> DataFrame:
    """Inner join of two tables written by :func:`store_for_join`, bucket by bucket."""
    left, right = spark.table(left_table).alias("left"), spark.table(right_table).alias("right")
    cond = F.col("left._cz_salt") == F.col("right._cz_salt")
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (left[lk] == right[rk])
    return left.hint("merge").join(right, cond).drop("_cz_salt")
