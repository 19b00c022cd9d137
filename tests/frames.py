"""Small in-memory tables built from a few fields, the rest filled with valid values."""

import datetime as dt
from decimal import Decimal as D

from autovalue.schemas import FINANCIALS, FLEET, LISTINGS, PROJECT_CONFIG

LISTING_DEFAULTS = dict(
    car_platform="site", id_che300=1, brand="B", series="S", model_year="2015",
    model_name="2015款 S 1.6L 自动", model_price=D("10.00"), color="白", auto="AT", location="L",
    province="P省", regional="R", regDate=dt.date(2015, 6, 1), update_time=dt.datetime(2018, 6, 1, 12, 0),
    user_years=D("3.00"), mile=D("5.00"), quotes=D("5.00"),
)


def listings(spark, *overrides):
    names = LISTINGS.names
    data = [tuple({**LISTING_DEFAULTS, **o}[n] for n in names) for o in overrides]
    return spark.createDataFrame(data, LISTINGS)


FLEET_DEFAULTS = dict(
    car_id=1, type_name="T", belong_project=1, project_name="p", is_sold=0, operate_status=4,
    license_reg_date=dt.date(2016, 1, 1), kilometre=D("3.00"), sell_time=None,
)


def fleet(spark, *overrides):
    data = [tuple({**FLEET_DEFAULTS, **o}[n] for n in FLEET.names) for o in overrides]
    return spark.createDataFrame(data, FLEET)


def config(spark, *rows):
    return spark.createDataFrame(list(rows), PROJECT_CONFIG)


def financials(spark, *rows):
    return spark.createDataFrame(list(rows), FINANCIALS)
