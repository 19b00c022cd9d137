"""Valuation requests built from the fleet and the project configuration.

A request asks for the price of one catalogue model registered on one date,
valued on one date with one mileage.  Sold cars are valued once, at the sale
date; unsold cars of current and forward models at five dates from the run
date.  Unknown registration dates are repaired with the most common date of
the same model, and the odometer is replaced by an assumed yearly mileage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date, years_between
from autovalue.operators.joins import small_side
from autovalue.schemas import LEDGER_COLUMNS

#: Registration date that marks an unknown date in the fleet table.
UNKNOWN_REG_DATE = _dt.date(1899, 12, 31)

#: Project ids known to the business; other ids are reported by the audit.
KNOWN_PROJECTS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 20, 21, 22, 24, 25, 26, 27, 28, 29, 30, 31, 32,
                  37, 42, 41, 44, 45, 48, 50, 51, 52)

#: Car-level fleet columns carried with each request so the valuation needs
#: no second join back to the fleet.
CAR_COLUMNS = ["project_name", "is_sold", "operate_status"]

MAPPED_COLUMNS = ["car_id", "type_name", "belong_project", "id_che300", "is_future", "is_sold",
                  "operate_status", "license_reg_date", "kilometre", "sell_time"]


def ledger(fleet: DataFrame, financials: DataFrame) -> DataFrame:
    """Vehicle status joined to purchase and sale money on ``car_id`` (inner)."""
    cars = fleet.select("car_id", "project_name", "is_sold", "operate_status")
    return cars.join(financials, "car_id", "inner").select(*LEDGER_COLUMNS)


def map_models(fleet: DataFrame, config: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Fleet rows paired with every config row of their (type_name, belong_project).

    Text keys compare exactly and NULL never matches; a type mapped to two
    models, or a repeated config row, gives several rows per car.
    """
    cfg = small_side(config.select("type_name", "belong_project", "id_che300", "is_future"))
    extra = [c for c in (keep or []) if c not in MAPPED_COLUMNS]
    return fleet.join(cfg, ["type_name", "belong_project"], "inner").select(*MAPPED_COLUMNS, *extra)


def _is_sold() -> Column:
    return F.col("is_sold") == 1


def _is_stock() -> Column:
    return (F.col("is_sold") == 0) & (F.col("operate_status") == 4) & (F.col("is_future") == 0)


def _is_forward() -> Column:
    return (F.col("is_sold") == 0) & (F.col("is_future") == 1)


def as_requests(mapped: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rename mapped rows to request columns; the valuation date is the sale date."""
    return mapped.select(
        F.col("id_che300").alias("select_model_id"),
        F.col("license_reg_date").alias("select_regDate"),
        F.col("kilometre").alias("select_mile"),
        F.col("sell_time").cast("date").alias("select_partition_month"),
        "car_id",
        *(extra or []),
    )


def sold_cohort(mapped: DataFrame) -> DataFrame:
    """Requests of sold cars, whatever the model's forward flag or the status is."""
    return as_requests(mapped.where(_is_sold()))


def stock_cohort(mapped: DataFrame) -> DataFrame:
    """Requests of unsold in-stock cars (status 4) of current models."""
    return as_requests(mapped.where(_is_stock()))


def forward_cohort(mapped: DataFrame) -> DataFrame:
    """Requests of unsold cars mapped to forward-stock models, any status."""
    return as_requests(mapped.where(_is_forward()))


def unsold_cohorts(mapped: DataFrame) -> DataFrame:
    """The stock and the forward cohort together, in one pass; no row is in both."""
    return as_requests(mapped.where(_is_stock() | _is_forward()))


def horizon_dates(as_of: _dt.date | str = DEFAULT_AS_OF, steps: int = 5, step_days: int = 31) -> list[_dt.date]:
    """Valuation dates of an unsold car: ``as_of`` plus 0, 31, 62, ... days."""
    start = as_date(as_of)
    return [start + _dt.timedelta(days=step_days * k) for k in range(steps)]


def expand_horizon(cohort: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, steps: int = 5,
                   step_days: int = 31) -> DataFrame:
    """Each request repeated at every horizon date (days, not months)."""
    dates = F.array(*[F.lit(d) for d in horizon_dates(as_of, steps, step_days)])
    return cohort.withColumn("select_partition_month", F.explode(dates)).select(*cohort.columns)


def raw_fleet_requests(mapped: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, steps: int = 5,
                       step_days: int = 31, extra: list[str] | None = None) -> DataFrame:
    """All requests before repair: sold cars once, unsold cars ``steps`` times.

    The cohorts are disjoint on (is_sold, is_future), so one pass over the
    mapped rows builds each row's list of valuation dates and explodes it,
    instead of scanning the fleet once per cohort and taking a union.
    """
    horizon = F.array(*[F.lit(d) for d in horizon_dates(as_of, steps, step_days)])
    dates = (
        F.when(_is_sold(), F.array(F.col("sell_time").cast("date")))
        .when(_is_stock() | _is_forward(), horizon)
    )
    return mapped.select(
        F.col("id_che300").alias("select_model_id"),
        F.col("license_reg_date").alias("select_regDate"),
        F.col("kilometre").alias("select_mile"),
        F.explode(dates).alias("select_partition_month"),
        "car_id",
        *(extra or []),
    )


def reg_date_modes(raw: DataFrame, ignore_invalid: bool = False,
                   unknown: _dt.date = UNKNOWN_REG_DATE) -> DataFrame:
    """Most common ``select_regDate`` per model; the latest date wins ties.

    Counted after expansion, so an unsold car counts once per date.  NULL is
    one value and wins only with the strictly highest count (a struct max
    orders NULL below every date).  With ``ignore_invalid`` the unknown mark
    and NULL are left out.  Both steps aggregate partially before they
    shuffle, so a popular model is never gathered row by row.
    """
    rows = raw
    if ignore_invalid:
        rows = rows.where(F.col("select_regDate").isNotNull() & (F.col("select_regDate") != F.lit(unknown)))
    counts = rows.groupBy("select_model_id", "select_regDate").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("select_model_id").agg(F.max(F.struct("_n", "select_regDate")).alias("_best"))
    return best.select("select_model_id", F.col("_best.select_regDate").alias("modal_reg_date"))


def repair_reg_date(requests: DataFrame, modes: DataFrame, unknown: _dt.date = UNKNOWN_REG_DATE,
                    cache: bool = False) -> DataFrame:
    """Replace the unknown mark with the model's modal date; NULL stays NULL."""
    joined = requests.join(small_side(modes, cache=cache), "select_model_id", "left")
    fixed = F.when(F.col("select_regDate") == F.lit(unknown), F.col("modal_reg_date")).otherwise(
        F.col("select_regDate")
    )
    return joined.withColumn("select_regDate", fixed).select(*requests.columns)


def fill_valuation_date(requests: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """A missing valuation date becomes the run date."""
    return requests.withColumn(
        "select_partition_month", F.coalesce(F.col("select_partition_month"), F.lit(as_date(as_of)))
    )


def with_assumed_mileage(requests: DataFrame, per_year: int = 3) -> DataFrame:
    """Replace mileage with ``per_year`` times the age in years (2 places, half even).

    The odometer is discarded.  NULL without a registration date; negative
    when the car is valued before it was registered.
    """
    age = years_between("select_partition_month", "select_regDate")
    return requests.withColumn("select_mile", (F.lit(per_year) * age).cast("decimal(10,2)"))


def fleet_requests(raw: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, per_year: int = 3,
                   modes: DataFrame | None = None, cache: bool = False) -> DataFrame:
    """Repaired, dated requests with assumed mileage, one per raw request."""
    modes = reg_date_modes(raw) if modes is None else modes
    repaired = repair_reg_date(raw, modes, cache=cache)
    return with_assumed_mileage(fill_valuation_date(repaired, as_of), per_year)


def as_scored_requests(requests: DataFrame) -> DataFrame:
    """Requests with the mileage type every scored request carries, ``decimal(10,2)``."""
    return requests.withColumn("select_mile", F.col("select_mile").cast("decimal(10,2)"))


# Scenario requests ---------------------------------------------------------

#: Registration date assumed for scenario models, and the nominal valuation
#: date they carry before expansion.
SCENARIO_REG_DATE = _dt.date(2018, 7, 1)
SCENARIO_VALUATION_DATE = _dt.date(2019, 7, 1)
#: Dates around which scenario models are valued.
SCENARIO_ANCHORS = (_dt.date(2019, 7, 2), _dt.date(2020, 7, 2))


def scenario_cohort(config: DataFrame, reg_date: _dt.date = SCENARIO_REG_DATE,
                    valuation_date: _dt.date = SCENARIO_VALUATION_DATE) -> DataFrame:
    """One request per config row marked as a scenario model (``is_future = 2``)."""
    return config.where(F.col("is_future") == 2).select(
        F.col("id_che300").alias("select_model_id"),
        F.lit(reg_date).alias("select_regDate"),
        F.lit(None).cast("decimal(8,2)").alias("select_mile"),
        F.lit(valuation_date).alias("select_partition_month"),
    )


def scenario_dates(anchors=SCENARIO_ANCHORS, reach: int = 2, step_days: int = 31) -> list[_dt.date]:
    return [a + _dt.timedelta(days=step_days * k) for a in anchors for k in range(-reach, reach + 1)]


def scenario_requests(cohort: DataFrame, anchors=SCENARIO_ANCHORS, reach: int = 2, step_days: int = 31,
                      per_year: int = 4) -> DataFrame:
    """Each scenario request at ``2 * reach + 1`` dates around each anchor."""
    dates = F.array(*[F.lit(d) for d in scenario_dates(anchors, reach, step_days)])
    expanded = cohort.withColumn("select_partition_month", F.explode(dates))
    return with_assumed_mileage(expanded, per_year).select(
        "select_model_id", "select_regDate", "select_mile", "select_partition_month"
    )
