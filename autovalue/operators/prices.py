"""What the market asks: listings priced far off their peers, and monthly price and variety trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autovalue.operators.joins import null_safe_join
from autovalue.operators.listings import with_age_band
from autovalue.sources.workspace import stored

PEERS = ["id_che300", "user_years_d"]


def peer_quartiles(clean: DataFrame) -> DataFrame:
    """``peers, q1, q3`` of the retention ratio per model and age band.

    Clean ratios have two places and lie below 1, so a group has under a hundred
    different ones: rows are counted per ratio first, and a running total of the
    counts finds the exact quartiles without gathering a group's rows.
    """
    counts = clean.groupBy(*PEERS, "quotes_p").agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*PEERS)
    running = counts.withColumns({
        "_upto": F.sum("_n").over(group.orderBy("quotes_p")), "peers": F.sum("_n").over(group),
    })
    reached = lambda quarters: F.min(F.when(4 * F.col("_upto") >= quarters * F.col("peers"), F.col("quotes_p")))
    return running.groupBy(*PEERS, "peers").agg(reached(1).alias("q1"), reached(3).alias("q3"))


def listing_price_outliers(clean: DataFrame, reach: float = 1.5) -> DataFrame:
    """Clean listings whose retention ratio lies more than ``reach`` quartile ranges outside their peers' quartiles.

    Peers share model and age band.  Repeated listings stay and count as peers.
    """
    banded = with_age_band(clean.where("id_che300 IS NOT NULL"))
    quartiles = stored(peer_quartiles(banded))
    margin = F.lit(reach).cast("decimal(4,2)") * (F.col("q3") - F.col("q1"))
    side = F.when(F.col("quotes_p") < F.col("q1") - margin, "low").when(F.col("quotes_p") > F.col("q3") + margin, "high")
    joined = null_safe_join(banded, quartiles, PEERS).withColumn("side", side).where("side IS NOT NULL")
    return joined.select(*clean.columns, "user_years_d", "peers", "q1", "q3", "side")


def market_price_index(plausible: DataFrame) -> DataFrame:
    """Chained monthly index of asking prices per brand; 100 before the first change.

    Each month's retention ratios are compared with those of the brand's month
    before, over the models and age bands listed in both, weighted by this
    month's listings.  The mix of cars on offer then doesn't move the index.
    """
    month = F.trunc("update_time", "month").alias("month")
    cells = stored(
        with_age_band(plausible).groupBy("brand", month, *PEERS)
        .agg(F.count("*").alias("n"), F.sum("quotes_p").cast("double").alias("total"))
    )
    brand = Window.partitionBy("brand").orderBy("month")
    months = cells.groupBy("brand", "month").agg(F.sum("n").alias("listings")).withColumn("_last", F.lag("month").over(brand))
    known = cells.where("id_che300 IS NOT NULL")
    last = known.select("brand", F.col("month").alias("_last"), *PEERS, (F.col("total") / F.col("n")).alias("_mean"))
    shared = known.join(months.select("brand", "month", "_last"), ["brand", "month"]).join(last, ["brand", "_last", *PEERS])
    changes = shared.groupBy("brand", "month").agg((F.sum("total") / F.sum(F.col("n") * F.col("_mean"))).alias("change"))
    so_far = F.sum(F.ln("change")).over(brand)
    return months.join(changes, ["brand", "month"], "left").select(
        "brand", "month", "listings", "change", (100 * F.exp(F.coalesce(so_far, F.lit(0.0)))).alias("price_index")
    )


def variety_summaries(plausible: DataFrame, precision: int = 14) -> DataFrame:
    """One row per province and month: its listings, and a sketch of the models among them.

    Sketches of several months merge into one of all their models, and a model
    counts once in the merged one.  With ``precision`` 14 an estimate is within
    about 1% of the exact number two times out of three.
    """
    month = F.trunc("update_time", "month").alias("month")
    return plausible.groupBy("province", month).agg(
        F.count("*").alias("listings"), F.hll_sketch_agg("id_che300", precision).alias("models")
    )


def variety_trend(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Different models per province in each month, and in the ``months`` months up to it.

    Only stored summaries are read: each goes to the months it counts for, and
    those with listings of their own merge what they got.
    """
    later = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    spread = summaries.select("province", later.alias("month"), "models", F.col("month").alias("_from"), "listings")
    own = F.col("_from") == F.col("month")
    return spread.groupBy("province", "month").agg(
        F.max(F.when(own, F.col("listings"))).alias("listings"),
        F.max(F.when(own, F.hll_sketch_estimate("models"))).alias("models"),
        F.hll_sketch_estimate(F.hll_union_agg("models")).alias(f"models_{months}m"),
    ).where("listings IS NOT NULL")
