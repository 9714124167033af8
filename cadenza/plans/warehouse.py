"""The warehouse: five typed Parquet tables in a catalog namespace, changed by whole loads.

Plain Parquet tables have no transactions, MERGE or constraints, so every change follows
one pattern: compute the new rows as DataFrames, write them to fresh folders, read them back
and validate keys and relationships, and only then tell the catalog. A failed
validation removes the folders this run wrote and leaves the previous warehouse untouched. Old
folders are left in place for rollback; removing them is an operational decision.

Tables are partitioned by load. A load that adds rows writes a folder of its own, which becomes
one more partition: stored files are neither read in full nor rewritten. A load that changes stored rows
replaces all partitions by one. What the catalog is to be told stands in a journal first, and a stopped load is
finished from it before the tables are read again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.integrity import (
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    duplicate_or_null_keys,
    orphan_keys,
    stored_keys,
)
from cadenza.operators.relational import conform
from cadenza.schema import (
    CLUSTER_KEYS,
    LOOKUP_COLUMNS,
    RELATIONSHIPS,
    SONGPLAYS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from cadenza.session import work_dir

#: Rows in one file of a table that is laid out by its keys, some hundred megabytes.
ROWS_PER_FILE = 2_000_000
#: The column that tells which load a row came with, and its value for rows that replaced all others.
LOAD, FIRST_LOAD = "load", "00000000"


class IntegrityError(RuntimeError):
    """The new warehouse contents break a key, NOT NULL or foreign-key constraint."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the current run created itself (never an input path)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def cluster_by(df: DataFrame, *columns: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Range-partition and sort by ``columns`` so files hold disjoint, sorted key ranges.

    Parquet min/max statistics then let a lookup or range filter on the first column skip most
    files and row groups. Files are as many as the rows need. Rows are not changed.
    """
    files = max(1, -(-df.count() // rows_per_file))
    return df.repartitionByRange(files, *columns).sortWithinPartitions(*columns)


@dataclass
class Validation:
    primary_keys: DataFrame
    fact_not_null: DataFrame
    foreign_keys: DataFrame


def validate_star(tables: dict[str, DataFrame]) -> Validation:
    """Constraint violations of the five star tables (all empty for a consistent load)."""
    keys = {name: spec.key[0] for name, spec in STAR_TABLES.items()}
    return Validation(
        primary_keys=check_primary_keys(tables, keys),
        fact_not_null=check_not_null(tables["songplays"], "songplay_id", list(SONGPLAYS.not_null)),
        foreign_keys=check_foreign_keys(tables, RELATIONSHIPS),
    )


def _require_none(checks: list[tuple[str, DataFrame]]) -> None:
    """Raise :class:`IntegrityError` on the first violation; all checks run in one job."""
    parts = [df.select(F.lit(label).alias("check"), F.to_json(F.struct(*df.columns)).alias("detail"))
             for label, df in checks]
    bad = reduce(DataFrame.unionByName, parts).limit(1).collect() if parts else []
    if bad:
        raise IntegrityError(f"{bad[0]['check']} violation: {bad[0]['detail']}")


def require_valid(tables: dict[str, DataFrame]) -> None:
    """Check all five tables in full."""
    v = validate_star(tables)
    _require_none([("primary key", v.primary_keys), ("not null", v.fact_not_null), ("foreign key", v.foreign_keys)])


def change_violations(stored: dict[str, DataFrame], replaced: dict[str, DataFrame],
                      added: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """Checks of a change to consistent tables that leave rows alone which it can't have broken.

    New rows need unique keys, no NULL where none may be, and parents. Stored rows can only have lost a
    parent, so they are looked at only if a replaced table lacks keys that it had.
    """
    checks = []
    kept = {**stored, **replaced}
    after = {n: df.unionByName(added[n]) if n in added else df for n, df in kept.items()}
    changed = {**replaced, **added}
    for name, rows in changed.items():
        key = STAR_TABLES[name].key[0]
        checks.append(("primary key", duplicate_or_null_keys(rows, key)))
        if name in added:
            checks.append(("primary key", stored_keys(rows, kept[name], key)))
        if name == "songplays":
            checks.append(("not null", check_not_null(rows, key, list(SONGPLAYS.not_null))))
    for r in RELATIONSHIPS:
        if r.child_table in changed:
            rows = changed[r.child_table]
            checks.append(("foreign key", orphan_keys(rows, r.child_column, after[r.parent_table], r.parent_column)))
        if r.parent_table in replaced and r.child_table not in replaced:
            had = stored[r.parent_table].select(r.parent_column)
            lost = had.join(after[r.parent_table].select(r.parent_column), r.parent_column, "left_anti")
            if lost.limit(1).count():
                orphans = stored[r.child_table].join(
                    lost.withColumnRenamed(r.parent_column, r.child_column), r.child_column, "left_semi")
                checks.append(("foreign key", orphans.select(r.child_column)))
    return checks


class Warehouse:
    """A catalog namespace holding the star tables, partitioned by load."""

    def __init__(self, spark: SparkSession, location: str, database: str = "music"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """A fresh warehouse under the shared work directory (for one-off jobs and tests)."""
        return cls(spark, work_dir(spark, "warehouse"), f"cadenza_{uuid.uuid4().hex[:10]}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name)).select(*WAREHOUSE_TABLES[name].columns)

    def tables(self) -> dict[str, DataFrame]:
        """The star tables, after any stopped load has been finished."""
        self.recover()
        return {name: self.table(name) for name in STAR_TABLES}

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.location}/{name}/v-{version}"

    def loads(self, name: str) -> list[str]:
        """The table's partitions, oldest first."""
        return sorted(r.partition.split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect())

    def _create(self, spec: TableSpec) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}, `{LOAD}` string) "
                       f"USING parquet PARTITIONED BY (`{LOAD}`) LOCATION '{self.location}/{spec.name}/_loads'")

    def _attach(self, spec: TableSpec, load: str, path: str) -> None:
        """Make a folder the partition of one load; the same again changes nothing."""
        part = f"ALTER TABLE {self.qualified(spec.name)} %s PARTITION (`{LOAD}` = '{load}')"
        self.spark.sql(f"{part % 'ADD IF NOT EXISTS'} LOCATION '{path}'")
        self.spark.sql(f"{part % ''} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def _point(self, spec: TableSpec, path: str) -> None:
        """Replace all rows of a table by those in a folder."""
        self._create(spec)
        old = [load for load in self.loads(spec.name) if load != FIRST_LOAD]
        self._attach(spec, FIRST_LOAD, path)
        for load in old:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} DROP IF EXISTS PARTITION (`{LOAD}` = '{load}')")
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def _apply(self, steps: list[tuple[str, str, str | None]]) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_catalog'")
        for name, path, load in steps:
            spec = WAREHOUSE_TABLES[name]
            if load is None:
                self._point(spec, path)
            else:
                self._attach(spec, load, path)

    def _swap(self, version: str, steps: list[tuple[str, str, str | None]]) -> None:
        """Point tables at new folders, from a journal that :meth:`recover` can finish."""
        journal = f"{self.location}/_swaps/{version}"
        rows = self.spark.createDataFrame(steps, "name string, path string, load string")
        rows.coalesce(1).write.parquet(journal)
        self._apply(steps)
        self._mark_done(journal)

    def _mark_done(self, journal: str) -> None:
        path, store = _hadoop_path(self.spark, f"{journal}/_done")
        store.create(path, True).close()

    def recover(self) -> None:
        """Finish a load that was stopped half-way, so that all tables are of one version."""
        path, store = _hadoop_path(self.spark, f"{self.location}/_swaps")
        for status in store.listStatus(path) if store.exists(path) else []:
            journal = status.getPath().toString()
            written, done = (store.exists(_hadoop_path(self.spark, f"{journal}/{mark}")[0]) for mark in ("_SUCCESS", "_done"))
            if written and not done:
                self._apply([tuple(r) for r in self.spark.read.parquet(journal).select("name", "path", "load").collect()])
                self._mark_done(journal)

    def reset(self) -> None:
        """Recreate the namespace with five empty typed tables."""
        self.recover()
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        self.ensure()

    def describe(self) -> DataFrame:
        """The columns of the star tables, in order, with types and whether they may be NULL."""
        rows = []
        for name, spec in STAR_TABLES.items():
            for k, column in enumerate(self.table(name).schema.fields, 1):
                required = column.name in spec.key or column.name in spec.not_null
                rows.append((name, k, column.name, column.dataType.simpleString(), not required))
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, nullable boolean")

    def ensure(self) -> None:
        """Create the namespace and empty tables where they do not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_catalog'")
        for spec in WAREHOUSE_TABLES.values():
            self._create(spec)

    def next_key(self, name: str = "songplays") -> int:
        """The number after the table's largest key, found in its latest load.

        Others are read only where file statistics allow for larger keys.
        """
        key, loads = F.col(WAREHOUSE_TABLES[name].key[0]), self.loads(name)
        if not loads:
            return 1
        rows = self.spark.table(self.qualified(name))
        last = rows.filter(F.col(LOAD) == loads[-1]).agg(F.max(key)).first()[0] or 0
        return (rows.filter(key > last).agg(F.max(key)).first()[0] or last) + 1

    def insert_select(self, name: str, rows: DataFrame, validate: bool = True) -> DataFrame:
        """Append a query result to a table (named columns, conformed to its types); stored files stay."""
        spec = STAR_TABLES[name]
        missing = [c for c in spec.columns if c not in rows.columns]
        filled = rows.select(*[F.col(c) for c in rows.columns],
                             *[F.lit(None).cast(spec.schema[c].dataType).alias(c) for c in missing])
        self.publish({}, added={name: conform(filled, spec)}, validate=validate)
        return self.table(name)

    def _write(self, name: str, df: DataFrame, path: str, layout: bool) -> None:
        spec = WAREHOUSE_TABLES[name]
        out = df.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])
        if layout and name in CLUSTER_KEYS:
            out = cluster_by(out, *CLUSTER_KEYS[name])
        writer = out.write.mode("errorifexists").option("parquet.bloom.filter.adaptive.enabled", "true")
        for column in LOOKUP_COLUMNS.get(name, ()):
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer.parquet(path)

    def publish(self, changed: dict[str, DataFrame], recreate: bool = False, validate: bool = True,
                added: dict[str, DataFrame] | None = None, layout: bool = True) -> dict[str, DataFrame]:
        """Write new contents of tables, and rows ``added`` to others, validate them, then swap.

        With ``recreate`` (a full refresh) tables that aren't named become empty. ``layout=False`` keeps the
        order in which the rows come, which saves a sort. Returns the named tables as they are after the change.
        """
        self.recover()
        added, version = added or {}, uuid.uuid4().hex[:12]
        if set(changed) & set(added):
            raise ValueError("a table is either replaced or added to")
        if not recreate:
            self.ensure()
        new = {**changed, **added}
        written = {name: self._version_path(name, version) for name in new}
        try:
            for name, df in new.items():
                self._write(name, df, written[name], layout)
            fresh = {name: self.spark.read.schema(WAREHOUSE_TABLES[name].schema).parquet(path)
                     for name, path in written.items()}
            star = {n: df for n, df in fresh.items() if n in STAR_TABLES}
            if validate and recreate:
                require_valid(star)
            elif validate:
                _require_none(change_violations({n: self.table(n) for n in STAR_TABLES},
                                                {n: df for n, df in star.items() if n in changed},
                                                {n: df for n, df in star.items() if n in added}))
        except Exception:
            for path in written.values():
                remove_own_folder(self.spark, path)
            raise
        if recreate:
            for name in WAREHOUSE_TABLES.keys() - written.keys():
                written[name] = self._version_path(name, version)
                self._write(name, self.spark.createDataFrame([], WAREHOUSE_TABLES[name].schema), written[name], False)
        loads = {name: f"{int(([FIRST_LOAD] + self.loads(name))[-1]) + 1:08d}" for name in added}
        self._swap(version, [(name, path, loads.get(name)) for name, path in written.items()])
        return {name: self.table(name) for name in new}
