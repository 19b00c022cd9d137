import datetime as dt
from decimal import Decimal as D


from autovalue.operators import fleet as fl
from autovalue.operators.audits import sentinel_mode_models

from tests.frames import config, fleet

REQ = ("select_model_id BIGINT, select_regDate DATE, select_mile DECIMAL(8,2), "
                         "select_partition_month DATE, car_id BIGINT")


def requests(spark, *rows):
    return spark.createDataFrame(list(rows), REQ)


def test_unsold_car_is_valued_at_five_dates(spark):
    mapped = fl.map_models(fleet(spark, dict(car_id=7)), config(spark, ("T", 1, 100, 0)))
    got = sorted(r.select_partition_month for r in fl.raw_fleet_requests(mapped, dt.date(2001, 6, 15)).collect())
    assert got == [dt.date(2001, 6, 15), dt.date(2001, 7, 16), dt.date(2001, 8, 16), dt.date(2001, 9, 16),
                   dt.date(2001, 10, 17)]


def test_cohorts_match_the_union_formulation(spark):
    cars = fleet(spark,
                 dict(car_id=1, is_sold=1, sell_time=dt.datetime(2018, 3, 4, 10, 0)),
                 dict(car_id=2, is_sold=1, sell_time=None),
                 dict(car_id=3, is_sold=0, operate_status=4),
                 dict(car_id=4, is_sold=0, operate_status=2),
                 dict(car_id=5, is_sold=None),
                 dict(car_id=6, type_name="T2"))
    cfg = config(spark, ("T", 1, 100, 0), ("T", 1, 101, 1), ("T", 1, 101, 1), ("T2", 1, 102, 2))
    mapped = fl.map_models(cars, cfg)
    unsold = fl.stock_cohort(mapped).unionByName(fl.forward_cohort(mapped))
    union = fl.sold_cohort(mapped).unionByName(fl.expand_horizon(unsold))
    one_pass = fl.raw_fleet_requests(mapped)
    assert union.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(union).count() == 0
    # car 1 and 2 sold x 3 config rows; car 3: stock (1) + forward (2) rows x 5; car 4: forward (2) x 5
    assert one_pass.count() == 2 * 3 + 3 * 5 + 2 * 5


def test_scenario_row_gets_ten_dates_and_assumed_mileage(spark):
    cohort = fl.scenario_cohort(config(spark, ("T", 1, 100, 2), ("T", 1, 100, 0)))
    got = sorted((r.select_partition_month, r.select_mile) for r in fl.scenario_requests(cohort).collect())
    dates = [d for d, _ in got]
    assert dates == [dt.date(y, m, d) for y in (2019, 2020)
                     for (m, d) in [(5, 1), (6, 1), (7, 2), (8, 2), (9, 2)]]
    # 2019-07-02 is 366 days after 2018-07-01: 4 x 1.00.
    assert dict(got)[dt.date(2019, 7, 2)] == D("4.00")


def test_mode_prefers_the_later_date_on_ties_and_counts_expanded_rows(spark):
    x, y = dt.date(2015, 1, 1), dt.date(2016, 1, 1)
    tie = requests(spark, (1, x, None, None, 1), (1, y, None, None, 2))
    assert fl.reg_date_modes(tie).collect()[0].modal_reg_date == y
    # Four sold cars on x, one unsold car on y counted five times.
    mapped = fl.map_models(
        fleet(spark, *[dict(car_id=i, is_sold=1, license_reg_date=x) for i in range(4)],
              dict(car_id=9, is_sold=0, license_reg_date=y)),
        config(spark, ("T", 1, 100, 0)))
    assert fl.reg_date_modes(fl.raw_fleet_requests(mapped)).collect()[0].modal_reg_date == y


def test_null_wins_the_mode_only_alone_and_stays_null(spark):
    x = dt.date(2015, 1, 1)
    tie = requests(spark, (1, None, None, None, 1), (1, x, None, None, 2))
    assert fl.reg_date_modes(tie).collect()[0].modal_reg_date == x
    alone = requests(spark, (1, None, None, None, 1), (1, None, None, None, 2), (1, x, None, None, 3))
    assert fl.reg_date_modes(alone).collect()[0].modal_reg_date is None


def test_repair_with_sentinel_mode_and_null_dates(spark):
    s = fl.UNKNOWN_REG_DATE
    raw = requests(spark, (1, s, None, None, 1), (1, s, None, dt.date(2018, 1, 1), 2),
                   (1, None, None, dt.date(2018, 1, 1), 3))
    out = {r.car_id: r for r in fl.fleet_requests(raw, dt.date(2018, 9, 17)).collect()}
    assert out[1].select_regDate == s and out[1].select_partition_month == dt.date(2018, 9, 17)
    assert out[3].select_regDate is None and out[3].select_mile is None
    assert [r.unknown_requests for r in sentinel_mode_models(raw, fl.reg_date_modes(raw)).collect()] == [2]
    valid = fl.reg_date_modes(raw, ignore_invalid=True)
    assert valid.count() == 0


def test_assumed_mileage_rounds_the_age_first(spark):
    reg = dt.date(2018, 1, 1)
    raw = requests(spark, (1, reg, D("9.99"), reg + dt.timedelta(days=100), 1),
                   (1, reg, D("9.99"), reg - dt.timedelta(days=100), 2))
    out = {r.car_id: r.select_mile for r in fl.with_assumed_mileage(raw, 3).collect()}
    assert out == {1: D("0.81"), 2: D("-0.81")}
