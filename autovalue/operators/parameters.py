"""Price parameters learned from listings and auctions, for one run date or for every month of the past."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date, years_between
from autovalue.operators.fitting import fit_price_model, moments, solved
from autovalue.operators.scoring import SHARE_BOUNDS
from autovalue.operators.valuation import PRICE_UNIT
from autovalue.sources.workspace import stored

TERMS = ["intercept", "per_year", "per_mile"]


def kept_share(terms: Column, age: Column, mile: Column) -> Column:
    """Share of the list price a car keeps by the linear model, within its bounds."""
    share = terms["intercept"] + terms["per_year"] * age + terms["per_mile"] * mile
    lo, hi = (F.lit(float(b)) for b in SHARE_BOUNDS)
    return F.when(share.isNotNull(), F.least(F.greatest(share, lo), hi))


def usable_lots(lots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sold lots with all that their listing value depends on, and the list price of their model."""
    prices = catalog.where("model_price > 0").select(F.col("car_id").alias("id_che300"), F.col("model_price").cast("double").alias("_new"))
    sold = lots.where("regDate IS NOT NULL AND mile IS NOT NULL AND auction_price IS NOT NULL")
    return sold.join(prices, "id_che300").select(
        "province", "auction_date", "_new", F.col("auction_price").cast("double").alias("_paid"),
        (F.datediff("auction_date", "regDate") / 365).alias("_age"), F.col("mile").cast("double").alias("_mile"),
    )


def _lot_sums(valued: DataFrame, keys: list[str]) -> DataFrame:
    """Number, summed price and summed listing value of the lots of each set of ``keys``."""
    value = F.col("_new") * kept_share(F.struct(*TERMS), F.col("_age"), F.col("_mile"))
    return valued.groupBy(*keys).agg(F.count("*").alias("lots"), F.sum("_paid").alias("_paid"), F.sum(value).alias("_value"))


def refreshed_coefficients(clean: DataFrame, lots: DataFrame, catalog: DataFrame, coefficients: DataFrame,
                           as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """New parameters of every province of ``coefficients``, unrounded, and the ``lots`` they rest on.

    The linear terms are fitted on ``clean`` listings, ``pm_factor`` is the
    summed price of the lots auctioned before ``as_of`` over their summed
    listing value.  A province without a fit or lots of its own takes those of
    all, and the old value where there are none at all.
    """
    fit = stored(fit_price_model(clean).withColumnRenamed("province", "_in"))
    whole = fit.where("_in IS NULL").select(F.struct(*TERMS)).scalar()
    own = coefficients.select("province", "pm_factor", *(F.col(t).cast("double").alias(f"_old_{t}") for t in TERMS))
    terms = own.join(fit, F.col("province") == F.col("_in"), "left").select(
        "province", "pm_factor", *(F.coalesce(F.col(t), whole[t], F.col(f"_old_{t}")).alias(t) for t in TERMS)
    )
    terms = stored(terms)
    past = usable_lots(lots.where(F.col("auction_date") < F.lit(as_date(as_of))), catalog)
    sums = stored(_lot_sums(past.join(terms, "province"), ["province"]))
    overall = sums.agg(F.sum("_paid") / F.sum("_value")).scalar()
    factor = F.coalesce(F.col("_paid") / F.col("_value"), overall, F.col("pm_factor").cast("double"))
    return terms.join(sums, "province", "left").select(
        "province", *TERMS, factor.alias("pm_factor"), F.coalesce("lots", F.lit(0)).cast("long").alias("lots")
    )


def monthly_parameters(plausible: DataFrame, lots: DataFrame, catalog: DataFrame, coefficients: DataFrame,
                       as_of: _dt.date | str = DEFAULT_AS_OF, months: int = 11) -> DataFrame:
    """``params_date, province`` and parameters as they could be learned on each first day of a month.

    A date's terms rest on listings last seen in the ``months`` months before it
    (``plausible`` ones, of any time), its auction factor on all earlier lots.
    Eleven months are what the cleaning rules call recent on the first of a month.
    Listings are read once: they become sums per province and month, and every
    date adds up the months it may know.  Dates without lots or without a unique
    fit over all provinces have no parameters.
    """
    last = F.lit(as_date(as_of))
    month = F.trunc("update_time", "month").alias("_month")
    sums = stored(plausible.groupBy("province", month).agg(*moments()))
    dates = F.explode(F.sequence(F.add_months("_month", 1), F.add_months("_month", months), F.expr("interval 1 month")))
    dated = sums.withColumn("params_date", dates).where(F.col("params_date") <= last)
    added = [F.sum(c).alias(c) for c in sums.columns if c not in ("province", "_month")]
    per = solved(dated.groupBy("params_date", "province").agg(*added), ["params_date", "province"])
    whole = solved(dated.groupBy("params_date").agg(*added), ["params_date"]).where("intercept IS NOT NULL")
    provinces = coefficients.select(F.collect_set("province")).scalar()
    every = whole.select("params_date", F.explode(provinces).alias("province"), F.struct(*TERMS).alias("_all"))
    own = per.where("intercept IS NOT NULL").select("params_date", "province", F.struct(*TERMS).alias("_own"))
    chosen = every.join(own, ["params_date", "province"], "left").withColumn("_terms", F.coalesce("_own", "_all"))
    terms = stored(chosen.select("params_date", "province", "_terms.*"))
    known = usable_lots(lots, catalog).join(terms, "province").where(F.col("auction_date") < F.col("params_date"))
    found = stored(_lot_sums(known, ["params_date", "province"]))
    overall = found.groupBy("params_date").agg((F.sum("_paid") / F.sum("_value")).alias("_factor"))
    return terms.join(overall, "params_date").join(found, ["params_date", "province"], "left").select(
        "params_date", "province", *TERMS, F.coalesce(F.col("_paid") / F.col("_value"), "_factor").alias("pm_factor"),
        F.coalesce("lots", F.lit(0)).cast("long").alias("lots"),
    )


def walk_forward_prices(sales: DataFrame, parameters: DataFrame, catalog: DataFrame) -> DataFrame:
    """``sales`` with the latest ``params_date`` before each and the ``predicted_price`` by these parameters.

    The price is the mean auction price over all provinces, in currency units.
    There are as few sets of parameters as months: each is one row with its
    provinces in an array, so a sale meets a single row and is never repeated
    per province.
    """
    sets = stored(parameters.groupBy("params_date").agg(F.collect_list(F.struct(*TERMS, "pm_factor")).alias("_set")))
    # A calendar of the sale dates, each with the last parameters learned before it.
    known_from = sets.select(F.date_add("params_date", 1).alias("sale_date"), "params_date")
    calendar = known_from.unionByName(sales.select("sale_date").distinct(), allowMissingColumns=True)
    so_far = F.max("params_date").over(Window.orderBy("sale_date"))
    calendar = stored(calendar.select("sale_date", so_far.alias("params_date")).distinct())
    prices = catalog.select(F.col("car_id").alias("select_model_id"), F.col("model_price").cast("double").alias("_new"))
    dated = sales.join(calendar, "sale_date").join(prices, "select_model_id")
    age = years_between("sale_date", "select_regDate").cast("double")
    mile = F.col("select_mile").cast("double")
    shares = F.transform("_set", lambda p: kept_share(p, age, mile) * p["pm_factor"])
    total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
    return dated.join(sets, "params_date", "left").withColumn(
        "predicted_price", PRICE_UNIT * F.col("_new") * total / F.size("_set")
    ).drop("_new", "_set")
