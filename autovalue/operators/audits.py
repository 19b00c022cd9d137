"""Data-quality audits of the fleet and configuration.

Each audit lists the rows that silently fall out of, or are multiplied in,
the valuation, so that they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.operators.fleet import KNOWN_PROJECTS, UNKNOWN_REG_DATE
from autovalue.operators.joins import small_side


def unlisted_projects(fleet: DataFrame, known: tuple[int, ...] = KNOWN_PROJECTS) -> DataFrame:
    """Distinct (belong_project, project_name) outside the known project ids."""
    outside = F.col("belong_project").isNotNull() & ~F.col("belong_project").isin(*known)
    return fleet.where(outside).select("belong_project", "project_name").distinct()


def unmapped_fleet_cars(fleet: DataFrame, config: DataFrame) -> DataFrame:
    """Cars with no config row of equal type name and project (NULL never matches)."""
    keys = small_side(config.select("type_name", "belong_project").distinct())
    return fleet.join(keys, ["type_name", "belong_project"], "left_anti").select(
        "car_id", "type_name", "belong_project"
    )


def cars_without_financials(requests: DataFrame, financials: DataFrame) -> DataFrame:
    """Distinct requested car ids that have no financial record."""
    cars = requests.select("car_id").distinct()
    return cars.join(financials.select("car_id"), "car_id", "left_anti")


def config_fanout(config: DataFrame) -> DataFrame:
    """Vehicle types with several config rows, and how many distinct models they map to."""
    return (
        config.groupBy("type_name", "belong_project")
        .agg(
            F.count(F.lit(1)).alias("config_rows"),
            F.countDistinct("id_che300").alias("models"),
        )
        .where(F.col("config_rows") >= 2)
    )


def sentinel_mode_models(raw: DataFrame, modes: DataFrame, unknown=UNKNOWN_REG_DATE) -> DataFrame:
    """Models whose modal date is unknown or missing, with their unknown-date request count."""
    bad = modes.where(F.col("modal_reg_date").isNull() | (F.col("modal_reg_date") == F.lit(unknown)))
    unknown_rows = (
        raw.where(F.col("select_regDate") == F.lit(unknown))
        .groupBy("select_model_id")
        .agg(F.count(F.lit(1)).alias("unknown_requests"))
    )
    return bad.join(unknown_rows, "select_model_id", "left").select(
        "select_model_id",
        "modal_reg_date",
        F.coalesce(F.col("unknown_requests"), F.lit(0)).cast("bigint").alias("unknown_requests"),
    )
