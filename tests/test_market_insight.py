"""Market insight and learned parameters against plain loops over small tables."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from autovalue.operators.evidence import nearest_listings
from autovalue.operators.listings import clean_listings, plausible_listings, with_age_band
from autovalue.operators.parameters import TERMS, monthly_parameters, refreshed_coefficients, walk_forward_prices
from autovalue.operators.prices import variety_summaries, variety_trend
from autovalue.operators.repairs import repaired_listings
from autovalue.operators.type_names import suggest_types
from autovalue.plans import jobs, queries
from autovalue.schemas import AUCTION_RESULTS, MODEL_CATALOG, PRICE_COEFFICIENTS
from autovalue.sources.tables import ParquetFolder, TableSource
from autovalue.sources.targets import FileTarget, Publication

from tests.frames import config, listings


def changes(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_types_are_found_whatever_their_distance(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("ab-款 ") for _ in range(rng.randrange(1, 12)))
    known = [(word(), rng.randrange(3), 1, 0) for _ in range(60)] + [("SUV-2017-0031", 1, 1, 0)] * 2
    asked = {(word(), rng.randrange(4)) for _ in range(80)} | {("suv 2017 0031", 1), ("SUV-2017-0031 ", 1), ("", 0)}
    asked = sorted(asked - {(name, project) for name, project, *_ in known})
    cars = [(i, name, project) for i, (name, project) in enumerate(asked * 2)]
    got = suggest_types(spark.createDataFrame(cars, "car_id long, type_name string, belong_project int"), config(spark, *known))
    expected = set()
    for name, project in asked:
        near = {k: changes(name, k) for k, p, *_ in known if p == project}
        least = min(near.values(), default=None)
        expected |= {(name, project, k, d, 2) for k, d in near.items() if d == least} or {(name, project, None, None, 2)}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_cars_of_a_popular_model_are_not_paired_with_all_its_listings(spark):
    day = lambda i: dt.date(2012, 1, 1) + dt.timedelta(days=30 * i)
    rows = [dict(regDate=day(i % 50), mile=D(i % 49 + 1), quotes=D(i % 7 + 1)) for i in range(3000)]
    cars = spark.createDataFrame([(i, 1, day(i % 60)) for i in range(2000)], "car_id long, select_model_id long, select_regDate date")
    found = nearest_listings(clean_listings(listings(spark, *rows), dt.date(2018, 9, 17)), cars, 3)
    assert found.count() == 6000
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().executedPlan().toString()) and "NestedLoop" not in plan


def months_before(day, n):
    at = day.year * 12 + day.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_the_price_index_compares_like_with_like(spark, data_root):
    d = f"{data_root}/sf0.001"
    cells = defaultdict(list)
    banded = with_age_band(plausible_listings(queries.Inputs(spark, d).listings))
    for r in banded.collect():
        cells[r.brand, r.update_time.date().replace(day=1), r.id_che300, r.user_years_d].append(float(r.quotes_p))
    months = defaultdict(set)
    for brand, month, *_ in cells:
        months[brand].add(month)
    expected = {}
    for brand, seen in months.items():
        index, last = 100.0, None
        for month in sorted(seen):
            own = {k[2:]: v for k, v in cells.items() if k[:2] == (brand, month)}
            both = [(v, cells[brand, last, *k]) for k, v in own.items() if k[0] is not None and (brand, last, *k) in cells]
            change = sum(map(sum, (v for v, _ in both))) / sum(len(v) * np.mean(p) for v, p in both) if both else None
            index *= change or 1
            expected[brand, month] = (sum(map(len, own.values())), change, index)
            last = month
    got = {(r.brand, r.month): (r.listings, r.change, r.price_index) for r in queries.market_price_index(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, (n, change, index) in expected.items():
        assert got[key][0] == n and (got[key][1] is None) == (change is None)
        assert math.isclose(got[key][1] or 1, change or 1, rel_tol=1e-9) and math.isclose(got[key][2], index, rel_tol=1e-9)


def test_variety_over_a_year_counts_each_model_once(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    publication = Publication(primary=FileTarget(scratch))
    got = {(r.province, r.month): r for r in jobs.model_variety_trend(spark, d, publication).collect()}
    models, count = defaultdict(set), defaultdict(int)
    for r in plausible_listings(queries.Inputs(spark, d).listings).select("province", "update_time", "id_che300").collect():
        models[r.province, r.update_time.date().replace(day=1)].add(r.id_che300)
        count[r.province, r.update_time.date().replace(day=1)] += 1
    assert got.keys() == count.keys()
    near = lambda a, b: abs(a - b) <= max(1, 0.05 * b)
    for (province, month), r in got.items():
        year = set().union(*(models.get((province, months_before(month, n)), set()) for n in range(12))) - {None}
        assert r.listings == count[province, month] and near(r.models, len(models[province, month] - {None})) and near(r.models_12m, len(year))


def test_large_summaries_merge_within_five_percent(spark):
    rows = spark.range(60_000).selectExpr(
        "'P' AS province", "cast(add_months(date'2018-01-01', cast(id % 12 AS int)) AS timestamp_ntz) AS update_time", "id % 25000 AS id_che300"
    )
    last = variety_trend(variety_summaries(rows.union(rows))).orderBy(F.desc("month")).first()
    assert abs(last.models_12m - 25_000) < 1250 and last.listings == 10_000


@pytest.fixture(scope="module")
def market(spark):
    """Made-up listings and auctions whose prices follow a rule that changes in 2018."""
    rng, rows, lots = random.Random(9), [], []
    for i in range(900):
        seen = dt.datetime(2017, 3, 1) + dt.timedelta(days=rng.randrange(500))
        years, mile = D(rng.randrange(50, 700)) / 100, D(rng.randrange(50, 1500)) / 100
        kept = 0.9 - 0.06 * float(years) - 0.005 * float(mile) - (0.1 if seen.year == 2018 else 0)
        rows.append(dict(update_time=seen, user_years=years, mile=mile, quotes=D(f"{100 * kept:.2f}"), model_price=D(100), province=rng.choice("PPPQ"), regDate=dt.date(2015, 1, 1)))
        sold = dt.date(2017, 4, 1) + dt.timedelta(days=rng.randrange(500))
        lots.append((i, rng.choice([1, 1, 1, 2, 9]), rng.choice("PQQR"), sold, rng.choice([dt.date(2014, 5, 1), None]), mile, rng.choice([D(40 + i % 9), None])))
    catalog = [(1, "S", "m", D(100)), (2, "S", "n", None), (3, "S", "o", D(50))]
    given = [(p, D("0.9"), D("-0.05"), D("-0.01"), D("0.8")) for p in "PQRT"]
    return (listings(spark, *rows), spark.createDataFrame(lots, AUCTION_RESULTS), spark.createDataFrame(catalog, MODEL_CATALOG),
            spark.createDataFrame(given, PRICE_COEFFICIENTS))


def plain_parameters(market, as_of):
    """Parameters by numpy's least squares and plain sums."""
    cars, lots, catalog, given = market
    rows = clean_listings(cars, as_of).where(F.col("update_time") < F.lit(dt.datetime.combine(as_of, dt.time()))).toPandas()
    new = {r.car_id: float(r.model_price) for r in catalog.collect() if r.model_price}

    def fit(part):
        x = np.column_stack([np.ones(len(part)), part.user_years.astype(float), part.mile.astype(float)])
        return np.linalg.lstsq(x, part.quotes_p.astype(float), rcond=None)[0] if len(part) >= 3 else None

    out, sums = {}, defaultdict(lambda: [0, 0.0, 0.0])
    for p in [r.province for r in given.collect()]:
        own = fit(rows[rows.province == p])
        out[p] = fit(rows) if own is None else own
    for lot in lots.collect():
        if lot.auction_date < as_of and lot.regDate and lot.auction_price and lot.id_che300 in new and lot.province in out:
            a, b, c = out[lot.province]
            share = a + b * (lot.auction_date - lot.regDate).days / 365 + c * float(lot.mile)
            for key in (lot.province, None):
                n, paid, value = sums[key]
                sums[key] = [n + 1, paid + float(lot.auction_price), value + new[lot.id_che300] * min(max(share, 0.05), 0.95)]
    ratio = lambda s: s[1] / s[2] if s[0] else None
    return {p: (*t, ratio(sums[p]) or ratio(sums[None]), sums[p][0]) for p, t in out.items()}


def test_parameters_are_learned_from_listings_and_lots(market):
    cars, lots, catalog, given = market
    as_of = dt.date(2018, 9, 1)
    got = refreshed_coefficients(clean_listings(cars, as_of), lots, catalog, given, as_of)
    expected = plain_parameters(market, as_of)
    rows = {r.province: tuple(r)[1:] for r in got.collect()}
    assert rows.keys() == expected.keys()
    for p, values in expected.items():
        assert np.allclose(rows[p], values, rtol=1e-6)
    none = refreshed_coefficients(clean_listings(cars, as_of), lots.limit(0), catalog, given, as_of)
    assert {(r.pm_factor, r.lots) for r in none.collect()} == {(0.8, 0)}


def test_each_month_knows_only_its_past(spark, market):
    cars, lots, catalog, given = market
    as_of = dt.date(2018, 9, 17)
    learned = monthly_parameters(plausible_listings(cars), lots, catalog, given, as_of)
    by_date = defaultdict(dict)
    for r in learned.collect():
        by_date[r.params_date][r.province] = tuple(r[c] for c in [*TERMS, "pm_factor", "lots"])
    assert min(by_date) == dt.date(2017, 5, 1) and max(by_date) == dt.date(2018, 9, 1)
    for day in (min(by_date), dt.date(2018, 1, 1), dt.date(2018, 5, 1), max(by_date)):
        expected = plain_parameters(market, day)
        assert by_date[day].keys() == expected.keys()
        for p, values in expected.items():
            assert np.allclose(by_date[day][p], values, rtol=1e-5)

    sold = [(c, m, dt.date(2015, 1, 1), D("9.00"), s) for c, (m, s) in enumerate(itertools.product(
        (1, 2, 3, 9), (dt.date(2017, 5, 1), dt.date(2017, 5, 2), dt.date(2018, 2, 1), dt.date(2018, 9, 16))))]
    sales = spark.createDataFrame(sold, "car_id long, select_model_id long, select_regDate date, select_mile decimal(10,2), sale_date date")
    priced = {r.car_id: (r.params_date, r.predicted_price) for r in walk_forward_prices(sales, learned, catalog).collect()}
    new = {1: 100, 2: None, 3: 50}
    assert priced.keys() == {c for c, m, *_ in sold if m in new}
    for c, m, registered, mile, day in sold:
        known = max((d for d in by_date if d < day), default=None)
        if m in new:
            age = round((day - registered).days / 365, 2)
            shares = [f * min(max(a + b * age + k * 9, 0.05), 0.95) for a, b, k, f, _ in by_date[known].values()] if known else []
            price = 10_000 * new[m] * float(np.mean(shares)) if shares and new[m] else None
            assert priced[c][0] == known and (priced[c][1] == price or math.isclose(priced[c][1], price, rel_tol=1e-9))

    # Later listings and lots at absurd prices change nothing that was known before.
    cut = dt.date(2018, 2, 1)
    odd_cars = cars.withColumn("quotes", F.when(F.col("update_time") >= F.lit(dt.datetime(2018, 2, 1)), F.lit(D(7))).otherwise(F.col("quotes")))
    odd_lots = lots.withColumn("auction_price", F.when(F.col("auction_date") >= F.lit(cut), F.lit(D(1))).otherwise(F.col("auction_price")))
    again = monthly_parameters(plausible_listings(odd_cars), odd_lots, catalog, given, as_of).where(F.col("params_date") <= F.lit(cut))
    assert {(r.params_date, r.province, round(r.pm_factor, 9), round(r.intercept, 9)) for r in again.collect()} == {
        (d, p, round(v[3], 9), round(v[0], 9)) for d, ps in by_date.items() if d <= cut for p, v in ps.items()
    }


def test_a_table_can_be_refreshed_from_itself(spark, data_root, scratch):
    target = FileTarget(scratch)
    spark.read.parquet(f"{data_root}/sf0.001/price_coefficients.parquet").write.parquet(f"{scratch}/price_coefficients")

    class Mixed(TableSource):
        """The given tables, but the parameters from where they are published."""

        def read(self, spark, name, schema):
            own = name == "price_coefficients"
            return ParquetFolder(scratch, "").read(spark, name, schema) if own else ParquetFolder(f"{data_root}/sf0.001").read(spark, name, schema)

    for _ in range(2):
        rows = jobs.refresh_price_coefficients(spark, Mixed(), Publication(primary=target), dt.date(2018, 9, 17)).collect()
    published = {r.province: r for r in target.read(spark, "price_coefficients", PRICE_COEFFICIENTS).collect()}
    assert len(published) == len(rows) == 31
    assert all(abs(float(published[r.province].pm_factor) - r.pm_factor) <= 0.00005001 for r in rows)


def test_mending_listings_again_changes_nothing(spark, data_root):
    inp = queries.Inputs(spark, f"{data_root}/odd")
    once = repaired_listings(inp.listings, inp.catalog, inp.coefficients)
    twice = repaired_listings(once.drop("repaired"), inp.catalog, inp.coefficients)
    assert once.where("repaired != ''").count() > 0 and twice.where("repaired != ''").count() == 0


def test_price_ranges_hold_four_times_out_of_five(spark, data_root):
    d = f"{data_root}/sf0.1"
    ranges = queries.stock_price_ranges(spark, d)
    lots = spark.read.parquet(f"{d}/auction_results.parquet").select(F.col("lot_id").alias("id"), "auction_price", "regDate", "mile")
    rows = ranges.where("source = 'auction'").join(lots, "id").where("auction_price IS NOT NULL AND low IS NOT NULL").toPandas()
    price, low, high = (rows[c].astype(float) for c in ("auction_price", "low", "high"))
    assert len(rows) >= 1000 and 0.76 <= ((low <= price) & (price <= high)).mean() <= 0.84
    assert (high - low).sum() <= 0.3 * price.sum() and (low >= 0).all() and (low <= high).all()
    assert ranges.where("source = 'fleet'").groupBy("id", "select_model_id").count().where("count != 31").isEmpty()
