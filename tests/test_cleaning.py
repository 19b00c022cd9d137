import datetime as dt
from decimal import Decimal as D

from autovalue.operators.listings import clean_listings, listing_rejects, with_retention
from autovalue.schemas import CLEAN_COLUMNS

from tests.frames import listings


def kept(spark, *overrides, as_of=dt.date(2018, 9, 17)):
    df = clean_listings(listings(spark, *overrides), as_of)
    return sorted(r.car_platform for r in df.collect())


def test_retention_is_tested_on_the_rounded_ratio(spark):
    # 0.054 and 0.946 round outside the open band, 0.056 and 0.944 inside it.
    rows = [dict(car_platform=n, quotes=q, model_price=D("100.00"))
            for n, q in [("a", D("5.40")), ("b", D("5.60")), ("c", D("94.40")), ("d", D("94.60"))]]
    assert kept(spark, *rows) == ["b", "c"]


def test_ratio_rounds_half_to_even(spark):
    df = with_retention(listings(spark, dict(quotes=D("0.25"), model_price=D("2.00")),
                                 dict(quotes=D("0.35"), model_price=D("2.00"))))
    assert sorted(r.quotes_p for r in df.collect()) == [D("0.12"), D("0.18")]


def test_zero_or_missing_list_price_drops_without_error(spark):
    df = with_retention(listings(spark, dict(model_price=D("0.00")), dict(model_price=None), dict(quotes=None)))
    assert [r.quotes_p for r in df.collect()] == [None, None, None]
    assert kept(spark, dict(model_price=D("0.00")), dict(model_price=None)) == []


def test_age_and_mileage_bounds_are_open(spark):
    rows = [dict(car_platform="a", user_years=D("0")), dict(car_platform="b", user_years=D("10")),
            dict(car_platform="c", mile=D("0")), dict(car_platform="d", mile=D("50")),
            dict(car_platform="e", user_years=D("9.99"), mile=D("49.99"))]
    assert kept(spark, *rows) == ["e"]


def test_recency_compares_months(spark):
    rows = [dict(car_platform="a", update_time=dt.datetime(2017, 9, 30, 23, 59)),
            dict(car_platform="b", update_time=dt.datetime(2017, 10, 1, 0, 0)),
            dict(car_platform="c", update_time=dt.datetime(2018, 10, 5, 8, 0))]
    assert kept(spark, *rows) == ["b", "c"]


def test_registration_at_most_two_years_before_model_year(spark):
    rows = [dict(car_platform="a", model_year="1997", regDate=dt.date(1994, 3, 1)),
            dict(car_platform="b", model_year="1997", regDate=dt.date(1995, 3, 1)),
            dict(car_platform="c", model_year="n/a", regDate=dt.date(1999, 3, 1)),
            dict(car_platform="d", model_year="2016款", regDate=dt.date(2016, 3, 1)),
            dict(car_platform="e", model_year=" 2016", regDate=dt.date(2016, 3, 1)),
            dict(car_platform="f", model_year="+2016", regDate=dt.date(2016, 3, 1)),
            dict(car_platform="g", model_year="", regDate=dt.date(2016, 3, 1)),
            dict(car_platform="h", model_year="2016", regDate=None)]
    assert kept(spark, *rows, as_of=dt.date(2018, 9, 17)) == ["b", "f"]


def test_rejects_carry_the_first_failed_rule_and_complete_the_listings(spark):
    rows = [dict(car_platform="ok"),
            dict(car_platform="r", quotes=None, user_years=D("0")),
            dict(car_platform="a", user_years=None),
            dict(car_platform="m", mile=D("60")),
            dict(car_platform="t", update_time=dt.datetime(2016, 1, 1)),
            dict(car_platform="y", model_year="n/a")]
    src = listings(spark, *rows)
    rejects = {r.car_platform: r.reject_reason for r in listing_rejects(src).collect()}
    assert rejects == {"r": "retention", "a": "age", "m": "mileage", "t": "recency", "y": "model_year"}
    both = clean_listings(src).unionByName(listing_rejects(src).drop("reject_reason"))
    assert both.select(*CLEAN_COLUMNS).drop("quotes_p").exceptAll(src).count() == 0
    assert both.count() == src.count()


def test_repeated_rows_stay_repeated(spark):
    assert kept(spark, dict(car_platform="x"), dict(car_platform="x")) == ["x", "x"]


def test_clean_and_rejected_listings_partition_the_odd_table(spark, data_root):
    from autovalue.plans.inputs import Inputs

    src = Inputs(spark, f"{data_root}/odd").listings
    both = clean_listings(src).unionByName(listing_rejects(src).drop("reject_reason")).drop("quotes_p")
    assert both.exceptAll(src).count() == 0 and src.exceptAll(both).count() == 0
