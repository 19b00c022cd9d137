"""Exact duplicates by progressive refinement.

Texts are compared after deleting ASCII white space.  They are grouped by
length, then by a hash of their beginning, and only rows of groups that still
hold several texts have their full content hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.tables import keep, table

#: Characters hashed in the second refinement step.
PREFIX_CHARS = 64
#: Surviving groups are told to the scan as slots of this range, so at most this many integers are broadcast.
#: Two groups in one slot only cost some needless hashing.
SLOTS = 1 << 20


def without_space(text: Column) -> Column:
    """``text`` without space, tab, line feed, vertical tab, form feed and carriage return; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for
    every row.  Of equal texts the longest original stays, then the smallest
    id.  NULL text equals empty text.  Repeated rows count in ``group_size``;
    all rows carrying the kept id stay.  A NULL id is kept only where its whole
    group has none.  ``digest`` is the SHA-256 of the compared text, NULL for
    texts refinement proved single unless ``digest`` asks for all.  Other
    columns of ``docs`` are ignored, so their names cannot clash.
    """
    text = without_space(F.col("text"))
    signed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id",
        F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        text.alias("bare"),
        F.octet_length(text).alias("size"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("head"),
    )
    several = F.count("*").alias("n")
    heads = signed.groupBy("size", "head").agg(several)
    sizes = heads.groupBy("size").agg(F.sum("n").alias("n")).where("n > 1").select("size")
    slot = F.pmod(F.xxhash64("size", "head"), F.lit(SLOTS))
    slots = (
        heads.where("n > 1").join(sizes, "size", "left_semi")
        .select(slot.alias("slot")).distinct().withColumn("open", F.lit(True))
    )
    full = F.sha2(F.col("bare"), 256)
    rows = keep(
        signed.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left")
        .select("id", "chars", F.col("open").isNotNull().alias("open"),
                (full if digest else F.when(F.col("open"), full)).alias("digest"))
    )
    best = (
        rows.where("open").groupBy("digest")
        .agg(F.count("*").alias("size"),
             F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("no_id"), "id")).alias("best"))
        .where("size > 1")
        .select("digest", F.col("best.id").alias("keep_id"), "size")
    )
    found = rows.join(best, "digest", "left")
    return found.select(
        "id",
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's digest."""
    found = exact_duplicates(table(spark, data_dir, "documents"), digest=True)
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
