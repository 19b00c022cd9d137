"""Market evidence for valued vehicles: the most similar listings of each one's model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autovalue.sources.workspace import stored

#: What tells one listing from another, and is shown as evidence.
EVIDENCE_COLUMNS = ["car_platform", "location", "regDate", "update_time", "mile", "quotes"]


def _preference() -> list[Column]:
    """Which of equally old listings are shown first: the freshest, then the cheapest."""
    return [F.desc("update_time"), F.asc("quotes"), F.asc("mile"), F.desc("regDate"), F.asc("car_platform"), F.asc("location")]


def _starts(dates: DataFrame, listed: DataFrame) -> DataFrame:
    """For each asked date of a model, how many of the model's ``listed`` rows come before it and not before it."""
    asked = dates.select("select_model_id", F.col("select_regDate").alias("_day"), F.lit(0).alias("_n"), F.lit(True).alias("_asked"))
    there = listed.groupBy("select_model_id", F.col("regDate").alias("_day")).agg(F.count("*").alias("_n"))
    days = asked.unionByName(there.withColumn("_asked", F.lit(False))).groupBy("select_model_id", "_day")
    model = Window.partitionBy("select_model_id")
    before = F.coalesce(F.sum("_n").over(model.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return days.agg(F.sum("_n").alias("_n"), F.max("_asked").alias("_asked")).select(
        "select_model_id", F.col("_day").alias("select_regDate"), "_asked", before.alias("_before"),
        (F.sum("_n").over(model) - before).alias("_from"),
    ).where("_asked").drop("_asked")


def nearest_listings(clean: DataFrame, cars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings of each car's model registered closest to the car, at ``position`` 1 to ``k``.

    ``cars`` has ``car_id``, ``select_model_id`` and ``select_regDate``.  Equal
    listings count once.  Ties go to the freshest, then the cheapest listing.

    Cars are never paired with all listings of their model, as a popular one has
    a large share of both.  Only the first ``k`` listings of each model and date
    can be shown.  These are numbered along the calendar in both directions, and
    each date that cars ask for takes the ``k`` next numbers on either side by an
    equi-join.  Cars of one model and date share the result.
    """
    dates = stored(cars.select("select_model_id", "select_regDate").distinct())
    listed = clean.select(F.col("id_che300").alias("select_model_id"), *EVIDENCE_COLUMNS).distinct()
    listed = listed.join(dates.select("select_model_id").distinct(), "select_model_id", "left_semi")
    same_day = Window.partitionBy("select_model_id", "regDate").orderBy(*_preference())
    first = stored(listed.withColumn("_place", F.row_number().over(same_day)).where(F.col("_place") <= k))

    starts = stored(_starts(dates, first))
    model = Window.partitionBy("select_model_id")
    sides = []
    for start, day in (("_from", F.desc("regDate")), ("_before", F.asc("regDate"))):
        numbered = first.withColumn("_number", F.row_number().over(model.orderBy(day, "_place")))
        numbers = F.explode(F.sequence(F.col(start) + 1, F.col(start) + k))
        asked = starts.select("select_model_id", "select_regDate", numbers.alias("_number"))
        sides.append(asked.join(numbered, ["select_model_id", "_number"]))
    apart = F.abs(F.datediff("regDate", "select_regDate"))
    best = Window.partitionBy("select_model_id", "select_regDate").orderBy("days_apart", *_preference())
    found = sides[0].unionByName(sides[1]).withColumn("days_apart", apart).withColumn("position", F.row_number().over(best))
    shown = stored(found.where(F.col("position") <= k).drop("_number", "_place"))
    return cars.join(shown, ["select_model_id", "select_regDate"]).select(
        "car_id", "select_model_id", "select_regDate", "position", "days_apart", *EVIDENCE_COLUMNS
    )
