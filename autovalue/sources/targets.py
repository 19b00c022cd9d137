"""Publication targets: whole-table replacement and dated snapshots.

A result is written once, to the primary target, from its plan.  Replicas
and CSV exports are then copied from the primary's files, so the plan runs
once and every target receives identical rows.  Every write replaces its
target (or its run-date snapshot), so rerunning a job after a failure leaves
each target as a single clean run would.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autovalue.functions import as_date
from autovalue.sources.csv import export_csv
from autovalue.sources.workspace import stored


#: Published tables are written several times over; with this codec they take a sixth less room.
COMPACT = {"compression": "zstd"}


class Target:
    """Somewhere results are published."""

    def replace(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def replace_snapshot(self, df: DataFrame, table: str, as_of: _dt.date, column: str = "add_date") -> None:
        raise NotImplementedError

    def replace_snapshots(self, df: DataFrame, table: str, column: str = "add_date") -> None:
        """Replace the snapshots of all dates in ``column`` of ``df``; other dates stay."""
        for (day,) in df.select(column).distinct().collect():
            self.replace_snapshot(df.where(F.col(column) == F.lit(day)), table, day, column)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class FileTarget(Target):
    """Tables as folders under ``root``; snapshots are partitioned by date.

    A snapshot write replaces exactly the ``add_date=<as_of>`` folder, which
    also clears that date when the new result is empty, and leaves the other
    dates untouched.
    """

    root: str
    format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").format(self.format).options(**(COMPACT if self.format == "parquet" else {}))

    def replace(self, df: DataFrame, table: str) -> None:
        self._writer(df).save(self.path(table))

    def replace_snapshot(self, df: DataFrame, table: str, as_of: _dt.date, column: str = "add_date") -> None:
        day = as_date(as_of).isoformat()
        self._writer(df.drop(column)).save(f"{self.path(table)}/{column}={day}")

    def replace_snapshots(self, df: DataFrame, table: str, column: str = "add_date") -> None:
        writer = self._writer(df.repartition(column)).partitionBy(column)
        writer.option("partitionOverwriteMode", "dynamic").save(self.path(table))

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).format(self.format).load(self.path(table)).select(*schema.names)


@dataclass(frozen=True)
class JdbcTarget(Target):
    """Tables in a database reached over JDBC.

    Replacement truncates and bulk-inserts in parallel batches.  A snapshot
    first deletes the run date's rows with one parameterised statement on
    the Spark driver, then appends.
    """

    url: str
    properties: dict = field(default_factory=dict)

    def replace(self, df: DataFrame, table: str) -> None:
        props = {**self.properties, "truncate": "true"}
        df.write.jdbc(self.url, table, mode="overwrite", properties=props)

    def replace_snapshot(self, df: DataFrame, table: str, as_of: _dt.date, column: str = "add_date") -> None:
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {column} = ?")
            stmt.setDate(1, jvm.java.sql.Date.valueOf(as_date(as_of).isoformat()))
            stmt.executeUpdate()
            stmt.close()
        finally:
            conn.close()
        df.write.jdbc(self.url, table, mode="append", properties=self.properties)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        df = spark.read.options(**self.properties).jdbc(self.url, table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Publication:
    """The primary target, its replicas and an optional CSV export folder.

    With ``keep_runs`` the rows are first written to a folder of their own in
    the working folder.  What ``publish`` returns then stays readable after
    a later run has replaced the targets.
    """

    primary: Target
    replicas: tuple[Target, ...] = ()
    csv_root: str | None = None
    keep_runs: bool = False

    def publish(self, spark: SparkSession, table: str, df: DataFrame, schema: StructType,
                as_of: _dt.date | None = None) -> DataFrame:
        """Write ``df`` everywhere and return the published rows of this run.

        With ``as_of`` the table is a dated snapshot: only that date's rows
        are replaced.
        """
        rows = df.select(*schema.names)
        if self.keep_runs:
            rows = stored(rows, **COMPACT)
        if as_of is None:
            self.primary.replace(rows, table)
            written = self.primary.read(spark, table, schema)
        else:
            self.primary.replace_snapshot(rows, table, as_of)
            written = self.primary.read(spark, table, schema).where(F.col("add_date") == F.lit(as_date(as_of)))
        if self.keep_runs:
            written = rows
        for replica in self.replicas:
            if as_of is None:
                replica.replace(written, table)
            else:
                replica.replace_snapshot(written, table, as_of)
        if self.csv_root:
            export_csv(written, f"{self.csv_root.rstrip('/')}/{table}")
        return written
