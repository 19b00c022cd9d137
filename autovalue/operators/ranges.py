"""Price ranges: between which prices a vehicle will most likely be auctioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.functions import years_between
from autovalue.operators.parameters import TERMS, kept_share
from autovalue.sources.workspace import stored

#: Ages in full years from which on cars are taken together.
OLDEST = 8


def expected_prices(cars: DataFrame, coefficients: DataFrame, catalog: DataFrame) -> DataFrame:
    """``cars`` of catalogue models and known provinces with their ``_expected`` auction price and age in full years.

    NULL where the registration date, the mileage or the list price is missing.
    """
    prices = catalog.select(F.col("car_id").alias("select_model_id"), F.col("model_price").cast("double").alias("_new"))
    terms = coefficients.select("province", F.struct(*(F.col(c).cast("double").alias(c) for c in [*TERMS, "pm_factor"])).alias("_terms"))
    age = years_between("select_partition_month", "select_regDate").cast("double")
    share = kept_share(F.col("_terms"), age, F.col("select_mile").cast("double"))
    return cars.join(prices, "select_model_id").join(terms, "province").withColumns({
        "_expected": F.col("_new") * share * F.col("_terms.pm_factor"), "_years": F.least(F.greatest(F.floor(age), F.lit(0)), F.lit(OLDEST)),
    }).drop("_new", "_terms")


def price_ranges(cars: DataFrame, sold: DataFrame, coefficients: DataFrame, catalog: DataFrame, chance: float = 0.8) -> DataFrame:
    """``cars`` with ``low`` and ``high``, which enclose the auction price with the given ``chance``.

    The range is the expected price times what ``sold`` lots (with their
    ``auction_price``) fetched relative to theirs: as many of the lots of an age
    lie below the range as above it.  The quantiles are mergeable summaries per
    age, so lots are never sorted or gathered.
    """
    ratio = F.col("auction_price").cast("double") / F.col("_expected")
    past = expected_prices(sold, coefficients, catalog).where("_expected > 0 AND auction_price IS NOT NULL")
    ends = F.percentile_approx(ratio, [(1 - chance) / 2, (1 + chance) / 2], 10_000)
    learned = stored(past.rollup("_years").agg(ends.alias("_ends")))
    overall = learned.where("_years IS NULL").select("_ends").scalar()
    found = expected_prices(cars, coefficients, catalog).join(learned.where("_years IS NOT NULL"), "_years", "left")
    found = found.withColumn("_ends", F.coalesce("_ends", overall, F.array(F.lit(1.0), F.lit(1.0))))
    bound = lambda i: F.bround(F.col("_expected") * F.col("_ends")[i], 4).cast("decimal(12,4)")
    return found.withColumns({"low": bound(0), "high": bound(1)}).drop("_ends", "_expected", "_years")
