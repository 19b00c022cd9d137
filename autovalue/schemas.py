"""Fixed schemas of the input tables and the column order of each result.

Inputs are always read with these schemas and matched by column name, so a
source that adds, drops or reorders columns fails loudly or is pruned instead
of shifting values into the wrong column.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _TYPES[name]


def struct(columns: str) -> StructType:
    """Schema from ``"name TYPE, name TYPE, ..."`` using the few types of these tables."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, _type(kind.strip())))
    return StructType(fields)

LISTINGS = struct(
    "car_platform STRING, id_che300 BIGINT, brand STRING, series STRING, model_year STRING, "
    "model_name STRING, model_price DECIMAL(12,2), color STRING, auto STRING, location STRING, "
    "province STRING, regional STRING, regDate DATE, update_time TIMESTAMP_NTZ, "
    "user_years DECIMAL(6,2), mile DECIMAL(8,2), quotes DECIMAL(12,2)"
)

MODEL_CATALOG = struct(
    "car_id BIGINT, car_series1 STRING, model_name STRING, model_price DECIMAL(12,2)"
)

PROJECT_CONFIG = struct(
    "type_name STRING, belong_project INT, id_che300 BIGINT, is_future INT"
)

PRICE_COEFFICIENTS = struct(
    "province STRING, intercept DECIMAL(6,4), per_year DECIMAL(6,4), per_mile DECIMAL(6,4), "
    "pm_factor DECIMAL(6,4)"
)

FLEET = struct(
    "car_id BIGINT, type_name STRING, belong_project INT, project_name STRING, is_sold INT, "
    "operate_status INT, license_reg_date DATE, kilometre DECIMAL(8,2), sell_time TIMESTAMP_NTZ"
)

FINANCIALS = struct(
    "car_id BIGINT, cost DECIMAL(14,2), deal_price DECIMAL(14,2), detection_level STRING"
)

ADHOC_REQUESTS = struct(
    "select_model_id BIGINT, select_regDate DATE, select_mile DECIMAL(8,2), "
    "select_partition_month DATE"
)

AUCTION_RESULTS = struct(
    "lot_id BIGINT, id_che300 BIGINT, province STRING, auction_date DATE, regDate DATE, "
    "mile DECIMAL(8,2), auction_price DECIMAL(12,2)"
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "listings": LISTINGS,
    "model_catalog": MODEL_CATALOG,
    "project_config": PROJECT_CONFIG,
    "price_coefficients": PRICE_COEFFICIENTS,
    "fleet": FLEET,
    "financials": FINANCIALS,
    "adhoc_requests": ADHOC_REQUESTS,
    "auction_results": AUCTION_RESULTS,
}

LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
CLEAN_COLUMNS = LISTING_COLUMNS + ["quotes_p"]
# The comparable set puts the model id first, as its target table expects.
COMPARABLE_COLUMNS = ["id_che300"] + [c for c in CLEAN_COLUMNS if c != "id_che300"]
RAW_SERIES_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("model_year", "update_time")]

REQUEST_COLUMNS = [
    "select_model_id",
    "select_regDate",
    "select_mile",
    "select_partition_month",
    "car_id",
]
REQUEST_KEY = ["select_model_id", "select_regDate", "select_partition_month", "select_mile"]

VEHICLE_PRICE_COLUMNS = [
    "car_id",
    "select_model_id",
    "select_model_name",
    "select_model_price",
    "select_regDate",
    "select_partition_month",
    "select_mile",
    "fb_price",
    "pm_price",
]
LEDGER_COLUMNS = [
    "car_id",
    "project_name",
    "is_sold",
    "cost",
    "deal_price",
    "detection_level",
    "operate_status",
]
FLEET_VALUATION_COLUMNS = VEHICLE_PRICE_COLUMNS + LEDGER_COLUMNS[1:]
PROVINCE_VALUATION_COLUMNS = [
    "select_model_id",
    "select_model_name",
    "select_model_price",
    "province",
    "fb_price",
    "pm_price",
]
SCENARIO_VALUATION_COLUMNS = [
    "select_model_id",
    "select_model_name",
    "select_model_price",
    "select_regDate",
    "select_partition_month",
    "fb_price",
    "pm_price",
    "add_date",
]
ADHOC_VALUATION_COLUMNS = [
    "select_model_name",
    "select_model_price",
    "select_regDate",
    "select_partition_month",
    "fb_price",
    "pm_price",
    "add_date",
]

# Output schemas, used to read published tables back and to build empty
# results with the right columns.
SERIES_COUNTS_OUT = struct("series STRING, count_s BIGINT")
PROVINCE_SUPPLY_OUT = struct(
    "brand STRING, series STRING, province STRING, count_n BIGINT"
)
COMPARABLES_OUT = struct(
    "id_che300 BIGINT, car_platform STRING, brand STRING, series STRING, model_year STRING, "
    "model_name STRING, model_price DECIMAL(12,2), color STRING, auto STRING, location STRING, "
    "province STRING, regional STRING, regDate DATE, update_time TIMESTAMP_NTZ, "
    "user_years DECIMAL(6,2), mile DECIMAL(8,2), quotes DECIMAL(12,2), quotes_p DECIMAL(10,2)"
)
FLEET_VALUATION_OUT = struct(
    "car_id BIGINT, select_model_id BIGINT, select_model_name STRING, "
    "select_model_price DECIMAL(12,2), select_regDate DATE, select_partition_month DATE, "
    "select_mile DECIMAL(10,2), fb_price DECIMAL(12,2), pm_price DECIMAL(12,2), "
    "project_name STRING, is_sold INT, cost DECIMAL(14,2), deal_price DECIMAL(14,2), "
    "detection_level STRING, operate_status INT"
)
PROVINCE_VALUATION_OUT = struct(
    "select_model_id BIGINT, select_model_name STRING, select_model_price DECIMAL(12,2), "
    "province STRING, fb_price DECIMAL(12,2), pm_price DECIMAL(12,2)"
)
SCENARIO_VALUATION_OUT = struct(
    "select_model_id BIGINT, select_model_name STRING, select_model_price DECIMAL(12,2), "
    "select_regDate DATE, select_partition_month STRING, fb_price DECIMAL(12,2), "
    "pm_price DECIMAL(12,2), add_date DATE"
)
ADHOC_VALUATION_OUT = struct(
    "select_model_name STRING, select_model_price DECIMAL(12,2), select_regDate DATE, "
    "select_partition_month DATE, fb_price DECIMAL(12,2), pm_price DECIMAL(12,2), add_date DATE"
)

FLEET_VALUATION_HISTORY_OUT = StructType(list(FLEET_VALUATION_OUT.fields) + list(struct("add_date DATE").fields))

OUTPUT_SCHEMAS: dict[str, StructType] = {
    "series_counts": SERIES_COUNTS_OUT,
    "comparables": COMPARABLES_OUT,
    "province_supply": PROVINCE_SUPPLY_OUT,
    "fleet_valuation": FLEET_VALUATION_OUT,
    "province_valuation": PROVINCE_VALUATION_OUT,
    "scenario_valuation": SCENARIO_VALUATION_OUT,
    "adhoc_valuation": ADHOC_VALUATION_OUT,
}
