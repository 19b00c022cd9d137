"""Input tables read with fixed schemas, matched by column name."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autovalue.schemas import INPUT_SCHEMAS


class TableSource:
    """Where the input tables live."""

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A folder holding one Parquet file or folder per table, ``<name><suffix>``.

    The schema is given to the reader, so columns are matched by name, only
    the projected columns are decoded and filters reach the row groups.
    """

    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(name))


@dataclass(frozen=True)
class JdbcDatabase(TableSource):
    """Tables in a database reached over JDBC.

    ``partitions`` maps a table to ``(column, lower, upper, num_partitions)``
    so a large table is read by many tasks in parallel ranges; ``tables``
    maps our table names to the database's own.  Columns are selected by
    name and cast to the fixed schema.
    """

    url: str
    properties: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)
    partitions: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        reader = spark.read.options(**self.properties)
        table = self.tables.get(name, name)
        if name in self.partitions:
            column, lower, upper, n = self.partitions[name]
            df = reader.jdbc(self.url, table, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=n)
        else:
            df = reader.jdbc(self.url, table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source: TableSource | str, name: str) -> DataFrame:
    """Read input table ``name`` with its fixed schema.

    ``source`` may be a :class:`TableSource` or a folder path of Parquet tables.
    """
    src = ParquetFolder(source) if isinstance(source, str) else source
    return src.read(spark, name, INPUT_SCHEMAS[name])
