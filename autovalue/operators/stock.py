"""Selling the unsold vehicles: where each fetches most, and what a project's stock will bring."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date, mean_half_even, strict_mean
from autovalue.operators.allocation import allocate, room_by_share
from autovalue.operators.fleet import horizon_dates
from autovalue.operators.joins import null_safe_join, spread
from autovalue.operators.scoring import Scorer
from autovalue.operators.valuation import PRICE_UNIT
from autovalue.sources.workspace import stored

CAR_REQUEST = ["select_model_id", "select_regDate"]


def stock_sale_plan(requests: DataFrame, scorer: Scorer, financials: DataFrame,
                    as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """For each unsold car the province with the highest auction price now, and what waiting there would change.

    ``requests`` are fleet requests with ``is_sold``.  ``pm_last`` is the price in
    the same province on the last valuation date, ``margin_now`` today's price
    less the car's cost.  Among equal prices the first province by name wins.
    Cars that share a model and registration date are scored once, and their
    province is an aggregate of the scores, not a sort.
    """
    now, last = (F.lit(d) for d in (horizon_dates(as_of)[0], horizon_dates(as_of)[-1]))
    day = F.col("select_partition_month")
    unsold = stored(requests.where((F.col("is_sold") == 0) & ((day == now) | (day == last))).drop("is_sold").distinct())
    asked = unsold.select(*CAR_REQUEST, "select_mile", "select_partition_month").distinct()
    scores = scorer(spread(asked, *CAR_REQUEST, "select_partition_month"))
    price = lambda date: F.max(F.when(day == date, F.col("pm")))
    both = scores.groupBy(*CAR_REQUEST, "province").agg(price(now).alias("pm_now"), price(last).alias("pm_last"))
    best = both.groupBy(*CAR_REQUEST).agg(F.min(F.struct((-F.col("pm_now")).alias("_order"), "province", "pm_now", "pm_last")).alias("_best"))
    best = stored(best.select(
        *CAR_REQUEST, F.when(F.col("_best.pm_now").isNotNull(), F.col("_best.province")).alias("best_province"), "_best.pm_now", "_best.pm_last"
    ))
    cars = unsold.select("car_id", *CAR_REQUEST).distinct()
    costs = financials.select("car_id", "cost").distinct()
    margin = (PRICE_UNIT * F.col("pm_now") - F.col("cost")).cast("decimal(18,2)")
    return null_safe_join(cars, best, CAR_REQUEST).join(costs, "car_id", "left").select(
        "car_id", "select_model_id", "best_province", "pm_now", "pm_last", margin.alias("margin_now")
    )


def stock_allocation_plan(requests: DataFrame, scorer: Scorer, coefficients: DataFrame, listings: DataFrame,
                          as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One province for each unsold car, so that all together fetch the most and no market is flooded.

    ``requests`` are fleet requests with ``is_sold``.  A province takes its share
    of the cars by how many ``listings`` it has, rounded up.  A car's ``value``
    somewhere is the mean auction price of its models there; a car without a
    price is left out.
    """
    supply = coefficients.select("province").distinct().join(listings.groupBy("province").count(), "province", "left")
    supply = sorted((r["province"], r["count"] or 0) for r in supply.collect())
    unsold = requests.where((F.col("is_sold") == 0) & (F.col("select_partition_month") == F.lit(as_date(as_of))))
    unsold = stored(unsold.select("car_id", *CAR_REQUEST, "select_mile", "select_partition_month").distinct())
    scores = scorer(spread(unsold.drop("car_id").distinct(), *CAR_REQUEST))
    there = [F.max(F.when(F.col("province") == p, F.col("pm"))) for p, _ in supply]
    prices = stored(scores.groupBy(*CAR_REQUEST).agg(F.array(*there).alias("_pm")))
    totals = F.array(*[F.sum(F.col("_pm")[i]) for i in range(len(supply))])
    priced = null_safe_join(unsold, prices, CAR_REQUEST).groupBy(F.col("car_id").alias("id")).agg(
        totals.alias("_totals"), F.count("*").alias("_models"), F.max(F.exists("_pm", F.isnull)).alias("_unpriced")
    )
    mean = lambda total: mean_half_even(total, F.col("_models"), total_scale=4, scale=4, precision=12)
    cars = stored(priced.where("NOT _unpriced").select("id", F.transform("_totals", mean).alias("values")))
    plan = allocate(cars, room_by_share(cars.count(), [n for _, n in supply]))
    names = F.array(*[F.lit(p) for p, _ in supply])
    return plan.select(
        F.col("id").alias("car_id"), names[F.col("place")].alias("province"),
        F.col("values")[F.col("place")].alias("value"), F.array_max("values").alias("best_value"),
    )


def stock_value_forecast(valuation: DataFrame) -> DataFrame:
    """Expected auction value of each project's unsold stock per valuation date, against its cost.

    A car with several models counts once, at their mean price; a car without a
    cost or with a missing price is left out of that date.
    """
    cars = valuation.where(F.col("is_sold") == 0).groupBy("project_name", "select_partition_month", "car_id").agg(
        strict_mean("pm_price", input_scale=2).alias("_value"), F.max("cost").alias("_cost")
    )
    cost, value = F.sum("_cost").cast("decimal(20,2)"), (PRICE_UNIT * F.sum("_value")).cast("decimal(20,2)")
    return cars.where("_value IS NOT NULL AND _cost IS NOT NULL").groupBy("project_name", "select_partition_month").agg(
        F.count("*").alias("cars"), cost.alias("cost"), value.alias("expected_value"), (value - cost).cast("decimal(20,2)").alias("margin")
    )
