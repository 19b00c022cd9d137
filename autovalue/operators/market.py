"""Comparable-vehicle selection and supply counts over clean listings.

The comparable set starts from the clean listings of every tracked model.
A trim (model name, series, transmission) with fewer than ``min_rows`` such
listings is thin, and each thin trim adds every clean listing of its series,
transmission and model year.  Supply counts are taken per series and per
brand, series and province.

All the keyed sides here (tracked ids, thin groups, tracked series) are
small and are broadcast once a count proves it, so the listings themselves
are never shuffled except for partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.functions import strict_mean
from autovalue.operators.joins import null_safe_join, small_side
from autovalue.operators.listings import with_age_band
from autovalue.schemas import CLEAN_COLUMNS, COMPARABLE_COLUMNS, RAW_SERIES_COLUMNS

WIDENING_KEY = ["series", "auto", "model_year"]

#: Order of the comparable set inside each partition: like cars stand together, which makes its files smaller.
TRIM_ORDER = ["series", "model_name", "regDate"]


def series_counts(clean: DataFrame) -> DataFrame:
    """``count_s`` of clean listings per series, tracked or not; NULL is a group."""
    return clean.groupBy("series").agg(F.count(F.lit(1)).alias("count_s"))


def tracked_model_ids(config: DataFrame) -> DataFrame:
    """Distinct catalogue model ids that some project tracks."""
    return config.select("id_che300").distinct()


def exact_comparables(clean: DataFrame, tracked_ids: DataFrame, cache: bool = False) -> DataFrame:
    """Clean listings of exactly the tracked models (a semi join: no fan-out)."""
    return clean.join(small_side(tracked_ids, cache=cache), "id_che300", "left_semi").select(*CLEAN_COLUMNS)


def trim_counts(exact: DataFrame) -> DataFrame:
    """``cou`` of exact comparables per (model_name, series, auto)."""
    return exact.groupBy("model_name", "series", "auto").agg(F.count(F.lit(1)).alias("cou"))


def thin_trim_groups(counts: DataFrame, min_rows: int = 800) -> DataFrame:
    """Trim groups with fewer than ``min_rows`` comparables."""
    return counts.where(F.col("cou") < F.lit(min_rows))


def widening_keys(thin: DataFrame) -> DataFrame:
    """One key (series, auto, model year from the trim name) per thin group."""
    return thin.select("series", "auto", F.substring("model_name", 1, 4).alias("model_year"))


def widened_listings(clean: DataFrame, thin: DataFrame, cache: bool = False) -> DataFrame:
    """Clean listings matching a thin group's key, once per matching group.

    Keys are compared as exact text and NULL matches nothing.  A key shared by
    several thin groups repeats its rows once per group.
    """
    keys = widening_keys(thin)
    return clean.join(small_side(keys, cache=cache), WIDENING_KEY, "inner").select(*CLEAN_COLUMNS)


def comparables(exact: DataFrame, widened: DataFrame) -> DataFrame:
    """Multiset union of exact comparables and widened listings."""
    return exact.select(*COMPARABLE_COLUMNS).unionByName(widened.select(*COMPARABLE_COLUMNS))


def _copies(clean: DataFrame, tracked_ids: DataFrame, thin: DataFrame, cache: bool) -> DataFrame:
    """Clean listings with ``_copies``: 1 if exact, plus one per thin group sharing the key."""
    ids = tracked_ids.select("id_che300").distinct().withColumn("_exact", F.lit(1))
    keys = widening_keys(thin).groupBy(*WIDENING_KEY).agg(F.count(F.lit(1)).alias("_groups"))
    flagged = clean.join(small_side(ids, cache=cache), "id_che300", "left").join(
        small_side(keys, cache=cache), WIDENING_KEY, "left"
    )
    copies = F.coalesce(F.col("_exact"), F.lit(0)) + F.coalesce(F.col("_groups"), F.lit(0))
    return flagged.withColumn("_copies", copies.cast("int"))


def comparable_set(clean: DataFrame, tracked_ids: DataFrame, thin: DataFrame, cache: bool = False) -> DataFrame:
    """The comparable set in one pass over the clean listings.

    Equal to :func:`comparables` of the exact comparables and the widened
    listings, but each clean row is read once: two broadcast lookups give its
    number of copies (1 when it is an exact comparable, plus one for each
    thin group sharing its key), and the row is repeated that many times.
    Each partition is sorted by ``TRIM_ORDER`` before its rows are repeated.
    """
    rows = _copies(clean, tracked_ids, thin, cache).where(F.col("_copies") > 0).sortWithinPartitions(*TRIM_ORDER)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*COMPARABLE_COLUMNS)


def comparables_deduped(clean: DataFrame, tracked_ids: DataFrame, thin: DataFrame,
                        cache: bool = False) -> DataFrame:
    """Clean listings that are exact comparables or match a thin key, each once.

    The copy count comes from left joins against distinct keys, so no row is
    repeated and real twins in the listings stay twins.
    """
    return _copies(clean, tracked_ids, thin, cache).where(F.col("_copies") > 0).select(*COMPARABLE_COLUMNS)


def tracked_series(counts: DataFrame) -> DataFrame:
    """Distinct series among the trim groups (NULL included when present)."""
    return counts.select("series").distinct()


def tracked_series_listings(clean: DataFrame, series: DataFrame, cache: bool = False) -> DataFrame:
    """Clean listings of the tracked series; NULL series matches NULL."""
    return null_safe_join(clean, small_side(series, cache=cache), ["series"], "left_semi").select(
        *CLEAN_COLUMNS
    )


def province_supply(series_listings: DataFrame) -> DataFrame:
    """``count_n`` per (brand, series, province)."""
    return series_listings.groupBy("brand", "series", "province").agg(
        F.count(F.lit(1)).alias("count_n")
    )


def widening_shared_keys(clean: DataFrame, thin: DataFrame, cache: bool = False) -> DataFrame:
    """Widening keys shared by at least two thin groups, with rows per copy."""
    shared = (
        widening_keys(thin)
        .groupBy(*WIDENING_KEY)
        .agg(F.count(F.lit(1)).alias("thin_groups"))
        .where(F.col("thin_groups") >= 2)
    )
    shared = small_side(shared, cache=cache)
    rows = (
        clean.join(shared.select(*WIDENING_KEY), WIDENING_KEY, "left_semi")
        .groupBy(*WIDENING_KEY)
        .agg(F.count(F.lit(1)).alias("rows_per_copy"))
    )
    # Keys with a NULL part match no listing, so they keep a zero count.
    out = shared.join(rows, WIDENING_KEY, "left")
    return out.select(
        *WIDENING_KEY,
        "thin_groups",
        F.coalesce(F.col("rows_per_copy"), F.lit(0)).cast("bigint").alias("rows_per_copy"),
    )


def tracked_model_coverage(clean: DataFrame, tracked_ids: DataFrame, cache: bool = False) -> DataFrame:
    """Clean listing count for every tracked model id (0 when it has none)."""
    ids = small_side(tracked_ids, cache=cache)
    counts = (
        clean.join(ids, "id_che300", "left_semi")
        .groupBy("id_che300")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    return ids.join(counts, "id_che300", "left").select(
        "id_che300", F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows")
    )


def retention_by_age_band(clean: DataFrame, width: float = 0.75, top: float = 10) -> DataFrame:
    """Row count and exact mean retention per (series, age band)."""
    return (
        with_age_band(clean, width, top)
        .groupBy("series", "user_years_d")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            strict_mean("quotes_p", input_scale=2, scale=2, precision=10).alias("mean_quotes_p"),
        )
    )


def retention_curve(comparable: DataFrame, width: float = 0.75, top: float = 10) -> DataFrame:
    """Rows and exact mean retention of the comparable set per (series, age band).

    Widened rows weigh in as often as they appear in the set, so the curve
    describes exactly the listings the prices are compared with.
    """
    return (
        listing_age_bands(comparable, width, top)
        .groupBy("series", "user_years_d")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            strict_mean("quotes_p", input_scale=2, scale=2, precision=10).alias("mean_quotes_p"),
        )
    )


def widening_gain(clean: DataFrame, thin: DataFrame, cache: bool = False) -> DataFrame:
    """For each thin trim: its exact comparables and the rows widening adds for it.

    ``widened_rows`` counts the clean listings matching the trim's key
    (series, transmission, model year from the trim name; NULL matches
    nothing), which the comparable set adds once for this trim.
    """
    keyed = thin.withColumn("model_year", F.substring("model_name", 1, 4))
    keys = small_side(keyed.select(*WIDENING_KEY).distinct(), cache=cache)
    rows = (
        clean.join(keys, WIDENING_KEY, "left_semi")
        .groupBy(*WIDENING_KEY)
        .agg(F.count(F.lit(1)).alias("widened_rows"))
    )
    return keyed.join(rows, WIDENING_KEY, "left").select(
        "model_name",
        "series",
        "auto",
        F.col("cou").alias("exact_rows"),
        F.coalesce(F.col("widened_rows"), F.lit(0)).cast("bigint").alias("widened_rows"),
    )


def series_comparables_raw(listings: DataFrame, config: DataFrame, catalog: DataFrame,
                           cache: bool = False) -> DataFrame:
    """Uncleaned listings of every series holding a tracked catalogue model.

    The tracked series come from the catalogue rows of tracked ids; listing
    series are matched as exact text and NULL matches nothing.
    """
    ids = small_side(tracked_model_ids(config), cache=cache)
    series = (
        catalog.join(ids, catalog["car_id"] == ids["id_che300"], "left_semi")
        .select(F.col("car_series1").alias("series"))
        .distinct()
    )
    return listings.join(small_side(series, cache=cache), "series", "left_semi").select(
        *RAW_SERIES_COLUMNS
    )


def retention_quantiles_by_series(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quartiles of ``quotes_p`` per series.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a series holding a large share of rows never gathers its
    values in one place; the rank error is at most ``1/accuracy`` of the rows.
    """
    q = F.percentile_approx("quotes_p", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.groupBy("series")
        .agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
        .select(
            "series",
            "listings",
            F.col("_q")[0].cast("decimal(10,2)").alias("q25"),
            F.col("_q")[1].cast("decimal(10,2)").alias("q50"),
            F.col("_q")[2].cast("decimal(10,2)").alias("q75"),
        )
    )


def approx_distinct_models_by_province(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog estimate of distinct model ids per province."""
    return clean.groupBy("province").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("id_che300", rsd).alias("models"),
    )


def listing_age_bands(comparable: DataFrame, width: float = 0.75, top: float = 10) -> DataFrame:
    """Comparables with their ``user_years_d`` age band."""
    return with_age_band(comparable.select(*COMPARABLE_COLUMNS), width, top)


class MarketCounts:
    """Every count the market job needs, from one aggregation over the clean listings.

    One grouping-set aggregation yields, side by side, the count per series,
    the count of exact comparables per trim (model name, series,
    transmission) and the count per (brand, series, province).  Province
    supply is the last restricted to the tracked series, which are known
    from the trim counts, so it needs no second pass over the listings.  The
    result has one row per group and is kept for the length of the job.
    """

    def __init__(self, clean: DataFrame, tracked_ids: DataFrame):
        ids = tracked_ids.select("id_che300").distinct().withColumn("_tracked", F.lit(True))
        flagged = clean.join(small_side(ids), "id_che300", "left").withColumn(
            "_tracked", F.coalesce(F.col("_tracked"), F.lit(False))
        )
        sets = [["series"], ["model_name", "series", "auto", "_tracked"], ["brand", "series", "province"]]
        self.groups = (
            flagged.groupingSets(sets, "series", "model_name", "auto", "_tracked", "brand", "province")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.grouping("model_name").alias("_no_trim"),
                F.grouping("brand").alias("_no_brand"),
            )
            .persist()
        )

    def series_counts(self) -> DataFrame:
        rows = self.groups.where((F.col("_no_trim") == 1) & (F.col("_no_brand") == 1))
        return rows.select("series", F.col("n").alias("count_s"))

    def trim_counts(self) -> DataFrame:
        rows = self.groups.where((F.col("_no_trim") == 0) & F.col("_tracked"))
        return rows.select("model_name", "series", "auto", F.col("n").alias("cou"))

    def province_supply(self) -> DataFrame:
        rows = self.groups.where(F.col("_no_brand") == 0).select(
            "brand", "series", "province", F.col("n").alias("count_n")
        )
        return null_safe_join(rows, small_side(tracked_series(self.trim_counts())), ["series"], "left_semi")

    def release(self) -> None:
        self.groups.unpersist()
