"""Roll-ups of scores into published valuations.

Every mean is exact and rounded half to even at 2 places, and is NULL when
any score in its group is NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date, strict_mean, weighted_strict_mean
from autovalue.operators.fleet import CAR_COLUMNS
from autovalue.operators.joins import null_safe_join, small_side, spread_in_order
from autovalue.operators.scoring import Scorer
from autovalue.schemas import (
    ADHOC_VALUATION_COLUMNS,
    FLEET_VALUATION_COLUMNS,
    PROVINCE_VALUATION_COLUMNS,
    REQUEST_KEY,
    SCENARIO_VALUATION_COLUMNS,
    VEHICLE_PRICE_COLUMNS,
)
from autovalue.sources.workspace import keep

VEHICLE_KEY = ["car_id", "select_model_id", "select_model_name", "select_model_price",
               "select_regDate", "select_partition_month", "select_mile"]
PROVINCE_KEY = ["select_model_id", "select_model_name", "select_model_price", "province"]
MODEL_KEY = ["select_model_id", "select_model_name", "select_model_price"]

#: Unit of the predicted prices (10,000s) in the currency units of deal prices.
PRICE_UNIT = 10000


def _price_means(weight: str | None = None):
    if weight is None:
        return [
            strict_mean("fb", input_scale=4).alias("fb_price"),
            strict_mean("pm", input_scale=4).alias("pm_price"),
        ]
    return [
        weighted_strict_mean("fb", weight, input_scale=4).alias("fb_price"),
        weighted_strict_mean("pm", weight, input_scale=4).alias("pm_price"),
    ]


def vehicle_prices(scores: DataFrame) -> DataFrame:
    """Mean ``fb`` and ``pm`` per car and request; identical requests pool."""
    return scores.groupBy(*VEHICLE_KEY).agg(*_price_means()).select(*VEHICLE_PRICE_COLUMNS)


def province_prices(scores: DataFrame, weight: str | None = None) -> DataFrame:
    """Mean prices per model and province over every score row.

    With ``weight`` each score row stands for that many identical requests.
    """
    return scores.groupBy(*PROVINCE_KEY).agg(*_price_means(weight)).select(*PROVINCE_VALUATION_COLUMNS)


def with_run_date(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Stamp every row with the run date as ``add_date``."""
    return df.withColumn("add_date", F.lit(as_date(as_of)))


def scenario_prices(scores: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean prices per model, registration date and valuation year, dated ``as_of``."""
    year = F.date_format("select_partition_month", "yyyy").alias("select_partition_month")
    return (
        with_run_date(scores.groupBy(*MODEL_KEY, "select_regDate", year).agg(*_price_means()), as_of)
        .select(*SCENARIO_VALUATION_COLUMNS)
    )


def adhoc_prices(scores: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean prices per model name, list price, registration and valuation date.

    Model ids and mileages pool: models sharing a name and price merge.
    """
    return (
        with_run_date(
            scores.groupBy("select_model_name", "select_model_price", "select_regDate", "select_partition_month")
            .agg(*_price_means()),
            as_of,
        )
        .select(*ADHOC_VALUATION_COLUMNS)
    )


def mark_unsold(valued: DataFrame, unit: int = PRICE_UNIT) -> DataFrame:
    """Unsold cars take the predicted auction price as their deal price."""
    predicted = (F.col("pm_price") * F.lit(unit)).cast("decimal(14,2)")
    return valued.withColumn(
        "deal_price", F.when(F.col("is_sold") == 0, predicted).otherwise(F.col("deal_price"))
    )


def attach_ledger(prices: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Per-vehicle prices joined to the ledger on ``car_id``, unsold cars repriced."""
    joined = prices.join(ledger_rows, "car_id", "inner")
    return mark_unsold(joined).select(*FLEET_VALUATION_COLUMNS)


class FleetValuation:
    """Fleet valuation that scores each distinct request once.

    Many cars share a model, registration date and valuation date (and so
    the assumed mileage).  The scorer runs on the distinct request keys, each
    carrying its request count, which keeps the per-province fan-out
    proportional to distinct keys instead of cars.  Per-vehicle prices join
    the key prices back; per-province prices weigh each key by its count, so
    both equal the roll-ups of scoring every request.

    ``requests`` must carry ``car_id`` and the car columns ``project_name``,
    ``is_sold`` and ``operate_status`` beside the request columns.
    """

    def __init__(self, requests: DataFrame, scorer: Scorer, cache: bool = True):
        # Requests feed both the key scoring and the per-car join; with
        # ``cache`` they are kept (a few narrow columns per request) so the
        # fleet is not read again for the second use.
        self.requests = requests.persist() if cache else requests
        # The keys of a model stay together for the prices per model and province.
        counted = self.requests.groupBy(*REQUEST_KEY).agg(F.count(F.lit(1)).alias("_requests"))
        keyed = spread_in_order(counted, *REQUEST_KEY)
        scores = scorer(keyed.select("select_model_id", "select_regDate", "select_mile",
                                     "select_partition_month", "_requests"))
        # The scores feed two outputs; they are kept reliably (see ``keep``).
        self.scores = keep(scores) if cache else scores
        self._key_prices: DataFrame | None = None

    def province_valuation(self) -> DataFrame:
        return province_prices(self.scores, weight="_requests")

    def key_prices(self) -> DataFrame:
        return self.scores.groupBy(*REQUEST_KEY, "select_model_name", "select_model_price").agg(*_price_means())

    def _cars(self) -> DataFrame:
        return self.requests.select("car_id", *REQUEST_KEY, *CAR_COLUMNS).repartition("car_id").dropDuplicates()

    def _priced(self, cars: DataFrame) -> DataFrame:
        # The key set grows with models and dates, not with cars; it is
        # written once, so Spark knows their size.  Sorted, the names and
        # prices of a model stand together and take less room.
        if self._key_prices is None:
            self._key_prices = small_side(self.key_prices().sortWithinPartitions(*REQUEST_KEY), cache=True)
        return null_safe_join(cars, self._key_prices, REQUEST_KEY, "inner")

    def vehicle_prices(self) -> DataFrame:
        return self._priced(self._cars()).select(*VEHICLE_PRICE_COLUMNS)

    def fleet_valuation(self, financials: DataFrame) -> DataFrame:
        """Vehicle prices joined to the financial rows of each car, unsold cars repriced.

        The car columns already travel with the requests, so the financial
        rows are the only other input and one shuffle on ``car_id`` per side
        suffices.  They are joined before the prices: where those are too many
        to broadcast, the cars then move once more, not twice.
        """
        money = financials.select("car_id", "cost", "deal_price", "detection_level")
        return mark_unsold(self._priced(self._cars().join(money, "car_id", "inner"))).select(*FLEET_VALUATION_COLUMNS)

    def release(self) -> None:
        """Drop what the valuation kept in memory."""
        for df in (self.scores, self.requests, self._key_prices):
            if df is not None:
                df.unpersist()


def sold_price_backtest(valuation: DataFrame, unit: int = PRICE_UNIT) -> DataFrame:
    """Predicted against realised sale prices of sold cars, per project.

    Errors are in currency units: ``unit * pm_price - deal_price``.
    """
    sold = valuation.where(
        (F.col("is_sold") == 1) & F.col("pm_price").isNotNull() & F.col("deal_price").isNotNull()
    )
    error = (F.col("pm_price") * F.lit(unit) - F.col("deal_price")).cast("decimal(18,2)")
    return (
        sold.withColumn("_err", error)
        .groupBy("project_name")
        .agg(
            F.count(F.lit(1)).alias("cars"),
            strict_mean(F.abs(F.col("_err")), input_scale=2, scale=2, precision=18).alias("mean_abs_error"),
            strict_mean(F.col("_err"), input_scale=2, scale=2, precision=18).alias("mean_error"),
        )
    )
