"""Price models: scorers that turn valuation requests into per-province prices.

A scorer is any function ``requests -> scores``.  It receives requests with
``select_model_id, select_regDate, select_mile, select_partition_month`` and
any further columns (such as ``car_id`` or a weight), and returns one row per
request and province with those columns plus ``select_model_name``,
``select_model_price``, ``province``, ``fb`` (listing price) and ``pm``
(auction price), in 10,000s.  Requests for a model missing from the catalogue
give no rows.

:func:`linear_scorer` is the built-in model, computed entirely with column
expressions.  :func:`pandas_scorer` adapts any Python model that scores a
pandas frame, running it batch-wise with ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from autovalue.functions import years_between
from autovalue.operators.joins import small_side

Scorer = Callable[[DataFrame], DataFrame]

SCORE_COLUMNS = ["select_model_name", "select_model_price", "province", "fb", "pm"]

#: Bounds of the share of list price a used car keeps.
SHARE_BOUNDS = (Decimal("0.05"), Decimal("0.95"))


def _catalog_models(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("car_id").alias("select_model_id"),
        F.col("model_name").alias("select_model_name"),
        F.col("model_price").alias("select_model_price"),
    )


def priced_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with the catalogue name and list price of their model (inner)."""
    return requests.join(small_side(_catalog_models(catalog)), "select_model_id", "inner")


def linear_scorer(catalog: DataFrame, coefficients: DataFrame, bounds=SHARE_BOUNDS) -> Scorer:
    """Scorer of a per-province linear retention model.

    For a request of age ``a`` years (days / 365, 2 places, half even) and
    mileage ``m``: ``share = intercept + per_year * a + per_mile * m`` limited
    to ``bounds``, ``fb = list price * share`` and ``pm = fb * pm_factor``,
    both half even at 4 places.  A NULL age, mileage or price gives NULL.

    The province parameters travel to the executors as one array value (a
    scalar subquery evaluated once), and each request is exploded over it:
    the fan-out is the scorer's output, not a join.
    """
    lo, hi = (F.lit(b) for b in bounds)
    params = coefficients.select("province", "intercept", "per_year", "per_mile", "pm_factor")

    def score(requests: DataFrame) -> DataFrame:
        provinces = params.select(F.collect_list(F.struct(*params.columns)).alias("p")).scalar()
        priced = priced_requests(requests, catalog)
        base = ["select_model_id", "select_regDate", "select_mile", "select_partition_month"]
        others = [c for c in requests.columns if c not in base and c != "car_id"]
        tail = ["car_id"] if "car_id" in requests.columns else []
        # The age depends on the request only, so it is computed before the
        # fan-out rather than once per province.
        aged = priced.withColumn("_age", years_between("select_partition_month", "select_regDate"))
        exploded = aged.withColumn("_c", F.explode(provinces))
        raw_share = F.col("_c.intercept") + F.col("_c.per_year") * F.col("_age") + F.col("_c.per_mile") * F.col("select_mile")
        shared = exploded.withColumn("_share", raw_share)
        share = F.when(F.col("_share") < lo, lo).when(F.col("_share") > hi, hi).otherwise(F.col("_share"))
        fb = F.bround(F.col("select_model_price") * share, 4).cast("decimal(12,4)")
        scored = shared.withColumn("fb", fb).withColumn(
            "pm", F.bround(F.col("fb") * F.col("_c.pm_factor"), 4).cast("decimal(12,4)")
        )
        return scored.select(
            *base,
            "select_model_name",
            "select_model_price",
            F.col("_c.province").alias("province"),
            "fb",
            "pm",
            *others,
            *tail,
        )

    return score


def pandas_scorer(catalog: DataFrame, predict: Callable[[pd.DataFrame], pd.DataFrame],
                  output_schema: StructType) -> Scorer:
    """Adapt a Python model that prices a pandas batch of requests.

    ``predict`` receives the requests of one Arrow batch joined to their
    catalogue name and list price, and returns the rows of ``output_schema``
    (typically several per request, one per province).  Batches are formed
    by Spark, so the model never sees more than one batch at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = predict(batch)
            if len(out):
                yield out[[f.name for f in output_schema.fields]]

    def score(requests: DataFrame) -> DataFrame:
        return priced_requests(requests, catalog).mapInPandas(run, output_schema)

    return score
