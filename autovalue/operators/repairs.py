"""Mending of listings from the catalogue and from other listings of their city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.schemas import LISTING_COLUMNS
from autovalue.sources.workspace import stored


def _plain_name(name: str) -> Column:
    """A model name with single blanks, none at the ends."""
    return F.trim(F.regexp_replace(name, " +", " "))


def usual_provinces(listings: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``location, _usual``: the known province that most listings of each location have, the first by name among ties."""
    known = listings.join(coefficients.select("province"), "province", "left_semi")
    counts = known.where("location IS NOT NULL").groupBy("location", "province").agg(F.count("*").alias("_n"))
    return counts.groupBy("location").agg(F.min(F.struct(-F.col("_n"), "province")).getField("province").alias("_usual"))


def repaired_listings(listings: DataFrame, catalog: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Every listing with what can be told for sure put right, and the names of the changed columns in ``repaired``.

    A missing or unknown model id is taken from the one catalogue model of the
    listing's name.  A listing of a known model takes its series, name, year and
    price from the catalogue.  Transmissions are written in capitals, and a
    missing or unknown province becomes the usual one of the location.  Mending
    the result again changes nothing.

    The lookup tables are small aggregates, so Spark sends them to the listings
    and these are not shuffled.
    """
    models = catalog.select(
        F.col("car_id").alias("_id"), F.col("car_series1").alias("_series"), F.col("model_name").alias("_name"), F.col("model_price").alias("_price")
    )
    named = catalog.groupBy(_plain_name("model_name").alias("_plain")).agg(F.min("car_id").alias("_only"), F.count("*").alias("_ids"))
    named = stored(named.where("_ids = 1 AND _plain IS NOT NULL").drop("_ids"))
    known = coefficients.select(F.col("province").alias("_known"))
    usual = stored(usual_provinces(listings, coefficients).withColumnRenamed("location", "_location"))

    ids = catalog.select(F.col("car_id").alias("_listed"))
    found = (
        listings.join(ids, F.col("id_che300") == F.col("_listed"), "left")
        .join(named, _plain_name("model_name") == F.col("_plain"), "left")
        .withColumn("_new_id", F.coalesce("_listed", "_only", "id_che300"))
        .join(models, F.col("_new_id") == F.col("_id"), "left")
        .join(known, F.col("province") == F.col("_known"), "left")
        .join(usual, F.col("location") == F.col("_location"), "left")
    )
    in_catalog = F.col("_id").isNotNull()
    taken = lambda new, old: F.when(in_catalog, F.col(new)).otherwise(F.col(old))
    new = {
        "id_che300": F.col("_new_id"),
        "series": taken("_series", "series"),
        "model_year": F.when(in_catalog, F.substring("_name", 1, 4)).otherwise(F.col("model_year")),
        "model_name": taken("_name", "model_name"),
        "model_price": F.coalesce("_price", "model_price"),
        "auto": F.translate("auto", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "province": F.coalesce("_known", "_usual", "province"),
    }
    changed = F.concat_ws(",", *(F.when(~new[c].eqNullSafe(F.col(c)), F.lit(c)) for c in LISTING_COLUMNS if c in new))
    return found.select(*(new.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS), changed.alias("repaired"))
