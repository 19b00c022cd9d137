"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.sources.workspace import keep, stored

__all__ = ["by_row", "keep", "stored", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def by_row(docs: DataFrame, doc_col: str, text_col: str, work: Callable[[DataFrame], DataFrame], *id_cols: str) -> DataFrame:
    """What ``work`` returns for the columns ``doc`` and ``text``, with ``doc`` unique and 0 or more.

    Where ids are missing, negative or repeated, each row gets a number instead:
    in the order of ids, rows without one last, and of texts within an id.  The
    result's ``id_cols`` are turned back into ids.  ``doc`` cannot be NULL, so
    inner joins add no filter and share their shuffle of the texts with others.
    """
    known = F.coalesce("doc", F.lit(0).cast("long"))
    docs = docs.select(F.col(doc_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    if docs.groupBy("doc").count().where("count > 1 OR doc IS NULL OR doc < 0").isEmpty():
        return work(docs.withColumn("doc", known))
    rows = stored(docs.orderBy(F.col("doc").asc_nulls_last(), "text").withColumn("row", F.monotonically_increasing_id()))
    found = work(rows.select(F.col("row").alias("doc"), "text").withColumn("doc", known))
    names = rows.select(F.col("row").alias("__row"), F.col("doc").alias("__id"))
    for c in id_cols:
        found = found.join(names, F.col(c) == F.col("__row"), "left").withColumn(c, F.col("__id")).drop("__row", "__id")
    return found
