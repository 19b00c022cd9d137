"""Prices of models fitted on listings and auctions, against fits computed here."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import numpy as np
import pandas as pd

from autovalue.plans import queries


def test_fitted_prices_equal_a_least_squares_fit(spark, data_root, scratch):
    d, own = f"{data_root}/sf0.001", f"{scratch}/tables"
    os.mkdir(own)
    for name in os.listdir(d):  # the given files may be read-only, their copies must not be
        if os.path.isfile(f"{d}/{name}"):
            shutil.copyfile(f"{d}/{name}", f"{own}/{name}")
    clean = queries.clean_listings(spark, d).toPandas()
    given = pd.read_parquet(f"{d}/price_coefficients.parquet")

    def solve(rows):
        x = np.column_stack([np.ones(len(rows)), rows.user_years.astype(float), rows.mile.astype(float)])
        unique = len(rows) >= 3 and np.linalg.matrix_rank(x) == 3
        return np.linalg.lstsq(x, rows.quotes_p.astype(float), rcond=None)[0] if unique else None

    overall = solve(clean)
    for i, province in enumerate(given.province):
        fit = solve(clean[clean.province == province])
        for name, value in zip(("intercept", "per_year", "per_mile"), overall if fit is None else fit):
            given.loc[i, name] = Decimal(f"{value:.4f}")
    spark.createDataFrame(given.to_dict("records"), spark.read.parquet(f"{d}/price_coefficients.parquet").schema) \
        .write.mode("overwrite").parquet(f"{scratch}/coefficients")
    part = spark.read.parquet(f"{scratch}/coefficients").toPandas()
    part.to_parquet(f"{own}/price_coefficients.parquet")

    key = ["car_id", "select_model_name", "select_partition_month"]
    shown = [c for c in key if c in queries.fleet_valuation(spark, own).columns] + ["fb_price", "pm_price"]
    expected = queries.fleet_valuation(spark, own).select(*shown).toPandas().sort_values(shown[:-2] + ["fb_price"])
    got = queries.fitted_fleet_valuation(spark, d).select(*shown).toPandas().sort_values(shown[:-2] + ["fb_price"])
    assert len(got) == len(expected) > 0
    for price in ("fb_price", "pm_price"):
        assert np.allclose(got[price].astype(float), expected[price].astype(float), rtol=1e-3, atol=0.011, equal_nan=True)


def test_auction_prices_of_later_lots_are_met(spark, data_root):
    d = f"{data_root}/sf0.1"
    lots = spark.read.parquet(f"{d}/auction_results.parquet")
    late = lots.where(lots.auction_date >= dt.date(2018, 9, 17) - dt.timedelta(days=90)).where("auction_price is not null")
    late = late.selectExpr("id_che300 select_model_id", "regDate select_regDate", "cast(mile as decimal(10,2)) select_mile",
                           "auction_date select_partition_month", "province", "auction_price")
    scored = queries.external_price_model(spark, d)
    row = scored.join(late, late.columns[:5]).where("pm is not null").selectExpr(
        "count(*) n", "sum(abs(pm - auction_price)) / sum(auction_price) error").first()
    assert row.n >= 1000 and row.error <= 0.12


def test_one_price_per_request_and_province(spark, data_root):
    d = f"{data_root}/odd"
    scored = queries.external_price_model(spark, d)
    key = ["select_model_id", "select_regDate", "select_mile", "select_partition_month", "province"]
    assert scored.columns == key[:4] + ["select_model_name", "select_model_price", "province", "fb", "pm"]
    assert scored.count() == scored.select(key).distinct().count() > 0
    complete = "select_regDate is not null and select_mile is not null and select_partition_month is not null and select_model_price is not null"
    assert scored.where(f"({complete}) != (fb is not null and pm is not null and fb >= 0 and pm >= 0)").count() == 0
