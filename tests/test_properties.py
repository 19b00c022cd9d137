"""Properties that hold for any input, checked on generated rows."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from autovalue.functions import strict_mean, weighted_strict_mean
from autovalue.operators import fleet as fl
from autovalue.operators.listings import (
    clean_listings,
    filter_age,
    filter_mileage,
    filter_model_year,
    filter_recent,
    filter_retention,
    with_retention,
)

from tests.frames import config, fleet

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
prices = st.decimals(min_value=Decimal("-9999.9999"), max_value=Decimal("9999.9999"), places=4)


@SLOW
@given(st.lists(st.one_of(prices, st.none()), min_size=1, max_size=40), st.lists(st.integers(1, 9), min_size=40, max_size=40))
def test_means_equal_exact_decimal_rounding(spark, values, weights):
    rows = [(1, v, w) for v, w in zip(values, weights)]
    df = spark.createDataFrame(rows, "k INT, v DECIMAL(12,4), w BIGINT")
    got = df.groupBy("k").agg(strict_mean("v", 4).alias("m"), weighted_strict_mean("v", "w", 4).alias("wm")).collect()[0]
    if any(v is None for v in values):
        assert got.m is None and got.wm is None
        return
    plain = (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    total = sum(v * w for v, w in zip(values, weights))
    weighted = (total / sum(weights[: len(values)])).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    assert got.m == plain and got.wm == weighted


@SLOW
@given(st.integers(1, 6), st.integers(0, 4))
def test_each_unsold_car_gets_five_dates_and_each_scenario_row_ten(spark, cars, scenario_rows):
    cfg = config(spark, ("T", 1, 100, 0), *[("S", 1, 200 + i, 2) for i in range(scenario_rows)])
    mapped = fl.map_models(fleet(spark, *[dict(car_id=i) for i in range(cars)]), cfg)
    assert fl.raw_fleet_requests(mapped).count() == 5 * cars
    assert fl.scenario_requests(fl.scenario_cohort(cfg)).count() == 10 * scenario_rows


def test_cleaning_is_the_five_single_rule_filters(spark, data_root):
    src = spark.read.parquet(f"{data_root}/odd/listings.parquet")
    one_by_one = filter_model_year(filter_recent(filter_mileage(filter_age(filter_retention(with_retention(src))))))
    clean = clean_listings(src)
    assert one_by_one.exceptAll(clean).count() == 0 and clean.exceptAll(one_by_one).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from autovalue.operators import market as mk
    from autovalue.plans.inputs import Inputs

    inp = Inputs(spark, f"{data_root}/odd")
    results = []
    for parts in (1, 7):
        clean = clean_listings(inp.listings.repartition(parts))
        results.append(mk.series_counts(clean).union(mk.series_counts(clean.repartition(3, "brand"))))
    assert results[0].exceptAll(results[1]).count() == 0 and results[1].exceptAll(results[0]).count() == 0


def test_horizon_uses_days_not_months(spark):
    dates = fl.horizon_dates(dt.date(2018, 1, 31))
    assert dates == [dt.date(2018, 1, 31), dt.date(2018, 3, 3), dt.date(2018, 4, 3), dt.date(2018, 5, 4),
                     dt.date(2018, 6, 4)]
