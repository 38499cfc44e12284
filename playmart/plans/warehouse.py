"""The warehouse: seven parquet tables in one Spark catalog database.

* ``create_tables`` / ``drop_tables`` / ``reset`` manage the tables from the
  specs in :mod:`playmart.schema`.
* ``append`` adds rows (keyed inserts compute rows that are absent first).
* ``overwrite`` replaces a staging table's whole content.
* ``replace`` swaps in a new version of a table that was computed from the
  table itself (the user upsert): the new version is written in full to a
  side table, then the old table is dropped and the side table renamed. A
  run that stops between the two steps is completed the next time the
  warehouse is opened.

``songplays`` and ``time`` are partitioned by ``start_date``, the date of
``start_time``. A key falls in exactly one date, so a keyed insert reads only
the partitions of the dates present in its batch (:meth:`read_dates`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.checks import check_foreign_key, check_unique
from playmart.schema import DROP_ORDER, OPTIONAL_TABLES, PARTITION_COLUMN, STAR_TABLES, TABLES, TableSpec
from playmart.sources.scratch import free_with_scope, new_location

_NEXT = "__next"  # suffix of the side table used by replace()
USER_CHANGES = "user_changes"  # users noted by a running stream, not yet merged into the user table


class Warehouse:
    """The star tables of one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    # -------------------------------------------------------------- naming

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def spec(self, name: str) -> TableSpec:
        return TABLES[name] if name in TABLES else OPTIONAL_TABLES[name]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -------------------------------------------------------------- lifecycle

    @classmethod
    def open(cls, spark: SparkSession, database: str, location: str | None = None) -> "Warehouse":
        """Create the database and any missing table, finishing an interrupted
        table swap first."""
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
        wh = cls(spark, database)
        wh.recover()
        wh.create_tables()
        return wh

    def create_ddl(self, spec: TableSpec) -> str:
        cols = spec.ddl_columns()
        if spec.date_partitioned:
            return (
                f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({cols}, `{PARTITION_COLUMN}` date) "
                f"USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (`{PARTITION_COLUMN}`)"
            )
        return f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({cols}) USING parquet OPTIONS (compression 'zstd')"

    def create_tables(self, names: Iterable[str] | None = None) -> None:
        """``CREATE TABLE IF NOT EXISTS`` for each table, parents first."""
        for name in names or TABLES:
            self.spark.sql(self.create_ddl(self.spec(name)))

    def drop_tables(self, names: Iterable[str] = DROP_ORDER) -> list[tuple[str, bool]]:
        """``DROP TABLE IF EXISTS`` for each table, children first. Returns
        ``(name, existed)`` pairs. Unmerged changes go with the user table."""
        out = []
        for name in names:
            if name == "users":
                self.drop_user_changes()
            existed = self.exists(name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            out.append((name, existed))
        return out

    def reset(self, location: str | None = None) -> None:
        """Drop the database with everything in it, create it again, then drop
        and create the seven tables, empty."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        loc = f" LOCATION '{location}'" if location else ""
        self.spark.sql(f"CREATE DATABASE `{self.database}`{loc}")
        self.drop_tables()
        self.create_tables()

    def recover(self) -> None:
        """Finish a :meth:`replace` that stopped after dropping the old table."""
        for name in (*TABLES, *OPTIONAL_TABLES):
            side = name + _NEXT
            if self.exists(side):
                if not self.exists(name):
                    self.spark.sql(f"ALTER TABLE {self.qualified(side)} RENAME TO {self.qualified(name)}")
                else:
                    self.spark.sql(f"DROP TABLE {self.qualified(side)}")

    # -------------------------------------------------------------- reads

    def _table(self, name: str) -> DataFrame:
        """The table as stored now. Its file listing is refreshed first: a
        stream's micro-batches write through their own session, whose writes
        do not reach this session's cached listing."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns (the storage partition column
        is left out)."""
        return self._table(name).select(*self.spec(name).column_names)

    def read_dates(self, name: str, dates: list) -> DataFrame:
        """Rows of a date-partitioned table in the given dates only; the filter
        on the partition column prunes every other partition from the scan."""
        spec = self.spec(name)
        df = self._table(name)
        if spec.date_partitioned:
            df = df.where(F.col(PARTITION_COLUMN).isin(list(dates)))
        return df.select(*spec.column_names)

    def count(self, name: str) -> int:
        return self._table(name).count()

    def counts(self, names: Iterable[str]) -> dict[str, int]:
        """Row counts of several tables, computed in one job."""
        parts = [
            self._table(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return {r["t"]: r["n"] for r in out.collect()}

    # -------------------------------------------------------------- writes

    def _layout(self, name: str, df: DataFrame, in_time_order: bool = False) -> DataFrame:
        spec = self.spec(name)
        df = df.select(*spec.column_names)
        if spec.date_partitioned:
            df = df.withColumn(PARTITION_COLUMN, F.to_date(F.col("start_time")))
            if not in_time_order:
                # one writer per date, with adaptive splitting of very large dates
                df = df.hint("rebalance", PARTITION_COLUMN)
        return df

    def append(self, name: str, df: DataFrame, in_time_order: bool = False) -> None:
        """Append rows, in the table's column order. Rows whose partitions are
        ranges of time already (``in_time_order``) are written as they come."""
        self._layout(name, df, in_time_order).write.mode("append").insertInto(self.qualified(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole content of a table that ``df`` does not read."""
        self._layout(name, df).write.mode("overwrite").insertInto(self.qualified(name))

    def overwrite_dates(self, name: str, df: DataFrame) -> None:
        """Replace the dates of a date-partitioned table that ``df`` has rows
        for, leaving the others untouched. ``df`` must not read the table."""
        setting = "spark.sql.sources.partitionOverwriteMode"  # as a writer's option it has no effect on catalog tables
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            self.overwrite(name, df)
        finally:
            self.spark.conf.set(setting, before)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table with ``df`` even when ``df`` is computed from it:
        write the new version in full, then swap it in."""
        spec = self.spec(name)
        side = name + _NEXT
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(side)}")
        self.spark.sql(self.create_ddl(spec).replace(self.qualified(spec.name), self.qualified(side), 1))
        self._layout(name, df).write.mode("append").insertInto(self.qualified(side))
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(side)} RENAME TO {self.qualified(name)}")

    # -------------------------------------------------------------- user changes

    def create_user_changes(self) -> None:
        cols = TABLES["users"].ddl_columns()
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(USER_CHANGES)} ({cols}, batch_id bigint) USING parquet")

    def read_user_changes(self) -> DataFrame:
        return self._table(USER_CHANGES)

    def drop_user_changes(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(USER_CHANGES)}")

    def import_tables(self, tables: dict[str, DataFrame]) -> None:
        """Append existing star-table contents (for example an earlier
        warehouse's export), parents first."""
        for name in STAR_TABLES:
            if name in tables:
                self.append(name, tables[name])

    # -------------------------------------------------------------- listings

    def listing(self) -> DataFrame:
        """One row per table and declared column: table_name, column_pos (from
        1, declared order), column_name, data_type and the table's row count."""
        rows = []
        for name, spec in TABLES.items():
            n = self.count(name) if self.exists(name) else None
            for pos, col in enumerate(spec.columns, start=1):
                rows.append((name, pos, col.name, col.dtype, n))
        return self.spark.createDataFrame(
            rows, "table_name string, column_pos int, column_name string, data_type string, rows bigint"
        )


def fresh_warehouse(spark: SparkSession, prefix: str = "playmart") -> Warehouse:
    """A new, empty warehouse database in a fresh folder under the shared
    checkpoint folder. Made inside a ``scratch_scope``, it is dropped with it."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    free_with_scope(lambda: spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE"))
    return Warehouse.open(spark, name, new_location(spark, name))


def check_warehouse(wh: Warehouse) -> DataFrame:
    """Every broken rule in the star tables: repeated keys, NULLs in required
    columns and references without a parent row. Columns table_name, rule,
    column_name, value (as text), n (rows). Empty when the warehouse holds."""
    parts = []
    for name in STAR_TABLES:
        spec = wh.spec(name)
        table = wh.read(name)
        dupes = check_unique(table.where(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.key)), list(spec.key))
        parts.append(
            dupes.select(
                F.lit(name).alias("table_name"),
                F.lit("unique").alias("rule"),
                F.lit(",".join(spec.key)).alias("column_name"),
                F.concat_ws(",", *[F.col(k).cast("string") for k in spec.key]).alias("value"),
                "n",
            )
        )
        required = [c.name for c in spec.columns if c.required]
        missing = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n")) for c in required])
        parts.append(
            table.agg(missing.alias("missing"))
            .select(F.inline("missing"))
            .where("n > 0")
            .select(
                F.lit(name).alias("table_name"),
                F.lit("not_null").alias("rule"),
                "column_name",
                F.lit(None).cast("string").alias("value"),
                "n",
            )
        )
        for ref in spec.references:
            orphans = check_foreign_key(table, ref.column, wh.read(ref.parent), ref.parent_column, name)
            parts.append(
                orphans.select(
                    "child_table", F.lit("reference").alias("rule"), "column_name", "value", "n"
                ).withColumnRenamed("child_table", "table_name")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
