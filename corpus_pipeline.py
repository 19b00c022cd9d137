"""Documents made ready for training, stage by stage.

Texts of low quality go, then copies, then near copies, then documents that hold
passages of benchmark texts, and what is left is
turned into tokens.  Each stage takes the documents its predecessor kept.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm.bpe import encode, read_spec
from autovalue.llm.decontamination import contamination, phrase_matches
from autovalue.llm.exact_dedup import exact_duplicates
from autovalue.llm.near_duplicates import near_duplicates
from autovalue.llm.quality import THRESHOLD, quality_model, with_quality
from autovalue.llm.tables import stored, table
from autovalue.sources.workspace import delete_at_exit, work_root

#: The key every row gets in the first stage; ids can be missing or repeated.
ROW = "__row"
#: Column of the keys of rows to drop.
GONE = "__gone"


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped`` (column ``GONE``)."""
    return docs.join(dropped.select(GONE).distinct(), F.col(ROW) == F.col(GONE), "left_anti")


def rank() -> Column:
    """What orders rows: their id, rows without one last, then their key."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(ROW).alias("row"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects, and give every row its key."""
    model = quality_model(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    return with_quality(docs, model, score_col="__score").where(F.col("__score") >= THRESHOLD).drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    copies = exact_duplicates(docs.select(rank().alias("rank"), "text"), id_col="rank").where("not kept")
    return without(docs, copies.select(F.col("id.row").alias(GONE)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    later = stored(near_duplicates(docs, doc_col=ROW).where("component != doc").select("component", "doc"))
    grouped = later.union(later.select("component", F.col("component").alias("doc")).distinct())
    ranked = stored(docs.select(F.col(ROW).alias("doc"), rank().alias("rank")).join(grouped, "doc"))
    first = ranked.groupBy("component").agg(F.min("rank").alias("first")).select(F.col("first.row").alias("doc"))
    return without(docs, ranked.join(first, "doc", "left_anti").withColumnRenamed("doc", GONE))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark text."""
    found = contamination(*phrase_matches(docs, table(spark, sf_dir, "benchmark"), doc_col=ROW))
    return without(docs, found.where("n_hit > 0").withColumnRenamed("doc", GONE))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the length of the text they decode to."""
    encoded = encode(docs.select("doc_id", "text", "lang", "source"), read_spec(), decoded_col="decoded")
    return encoded.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        F.char_length("decoded").cast("long").alias("decoded_chars"),
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of ``sf_dir``; each result is written and read back by the next stage.

    The written results, the last one included, go when the application ends.
    """
    docs, root = table(spark, sf_dir, "documents"), f"{work_root(spark)}/pipeline-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        delete_at_exit(spark, root)
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
