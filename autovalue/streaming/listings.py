"""Streaming cleaning and supply counts of market listings."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from autovalue import DEFAULT_AS_OF
from autovalue.operators.joins import null_safe_join, small_side
from autovalue.operators.listings import clean_listings
from autovalue.operators.market import tracked_model_ids
from autovalue.plans.inputs import Inputs
from autovalue.schemas import CLEAN_COLUMNS, LISTINGS, OUTPUT_SCHEMAS, struct
from autovalue.sources.workspace import work_root

CLEAN_SCHEMA = StructType(list(LISTINGS.fields) + list(struct("quotes_p DECIMAL(10,2)").fields))


def listings_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Listings files arriving in ``source_dir`` as a stream, with the fixed schema.

    ``pattern`` restricts the files read (a glob on the file name).
    """
    reader = spark.readStream.schema(LISTINGS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def listings_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/listings.parquet``, one file or a folder of part files, as a stream.

    Files that arrive later need new names: a name already read is not read again.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/listings.parquet")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return listings_stream(spark, f"{data_dir}/listings.parquet")
    return listings_stream(spark, data_dir, "listings.parquet")


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_clean_listings(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                       as_of: _dt.date | str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Append the clean listings of each batch to a Parquet sink.

    The file sink records committed batches in its own log and the source
    offsets live in ``checkpoint_dir``, so a restart neither loses nor
    repeats rows.
    """
    clean = clean_listings(stream, as_of)
    writer = (
        clean.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _start(writer, available_now)


def read_clean_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Committed rows of a clean-listings sink."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(sink_dir).select(*CLEAN_COLUMNS)


def _changelog_writer(changelog_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog_dir)

    return write


def run_series_counts(stream: DataFrame, changelog_dir: str, checkpoint_dir: str,
                      as_of: _dt.date | str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Keep ``count_s`` per series in the state store; log changed groups per batch."""
    counts = clean_listings(stream, as_of).groupBy("series").agg(F.count(F.lit(1)).alias("count_s"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


SERIES_LOG = struct("series STRING, count_s BIGINT, batch_id BIGINT")
SUPPLY_LOG = struct("brand STRING, series STRING, province STRING, count_n BIGINT, tracked_rows BIGINT, batch_id BIGINT")


def _read_log(spark: SparkSession, changelog_dir: str, schema: StructType) -> DataFrame:
    """The change log, or no rows if the stream has not committed a batch yet."""
    try:
        return spark.read.schema(schema).parquet(changelog_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def current_series_counts(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The current series counts: the latest logged count of each series."""
    log = _read_log(spark, changelog_dir, SERIES_LOG)
    return _latest(log, ["series"], ["count_s"]).select(*OUTPUT_SCHEMAS["series_counts"].names)


def run_province_supply(stream: DataFrame, config: DataFrame, changelog_dir: str, checkpoint_dir: str,
                        as_of: _dt.date | str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Keep counts per (brand, series, province) and how many are tracked-model rows.

    Every clean listing is counted; a series counts as tracked once some
    clean listing of a tracked model carries it.  The static tracked-id set
    is joined to the stream as a broadcast side.
    """
    ids = small_side(tracked_model_ids(config).withColumn("_tracked", F.lit(1)))
    clean = clean_listings(stream, as_of).join(ids, "id_che300", "left")
    groups = clean.groupBy("brand", "series", "province").agg(
        F.count(F.lit(1)).alias("count_n"),
        F.sum(F.coalesce(F.col("_tracked"), F.lit(0))).cast("bigint").alias("tracked_rows"),
    )
    writer = (
        groups.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changelog_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now)


def current_province_supply(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current supply counts of the tracked series from the change log."""
    keys = ["brand", "series", "province"]
    state = _latest(_read_log(spark, changelog_dir, SUPPLY_LOG), keys, ["count_n", "tracked_rows"])
    tracked = state.where(F.col("tracked_rows") > 0).select("series").distinct()
    return null_safe_join(state, tracked, ["series"], "left_semi").select(*keys, "count_n")


def _stream_home(spark: SparkSession, query: str, data_dir: str, as_of) -> str:
    """State folder of a stream: every data folder and run date has its own."""
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {as_of}".encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/streams/{query}/{digest}"


def streaming_clean_listings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream the listings table of ``data_dir`` through cleaning; return the sink."""
    home = _stream_home(spark, "clean_listings", data_dir, as_of)
    run_clean_listings(listings_table_stream(spark, data_dir), home + "/sink", home + "/checkpoint", as_of)
    return read_clean_sink(spark, home + "/sink")


def streaming_series_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream the listings table of ``data_dir`` into series counts; return the current counts."""
    home = _stream_home(spark, "series_counts", data_dir, as_of)
    run_series_counts(listings_table_stream(spark, data_dir), home + "/log", home + "/checkpoint", as_of)
    return current_series_counts(spark, home + "/log")


def streaming_province_supply(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream the listings table of ``data_dir`` into province supply; return the current counts."""
    home = _stream_home(spark, "province_supply", data_dir, as_of)
    config = Inputs(spark, data_dir).config
    run_province_supply(listings_table_stream(spark, data_dir), config, home + "/log",
                        home + "/checkpoint", as_of)
    return current_province_supply(spark, home + "/log")
