from decimal import Decimal as D

from autovalue.operators import market as mk
from autovalue.operators.listings import clean_listings, with_age_band
from autovalue.schemas import PROJECT_CONFIG

from tests.frames import listings


def ids(spark, *values):
    return spark.createDataFrame([("t", 1, v, 0) for v in values], PROJECT_CONFIG).select("id_che300")


def trim(name, model_id, platform, n, series="S", auto="AT", year="2015"):
    return [dict(car_platform=platform, id_che300=model_id, model_name=name, series=series, auto=auto,
                 model_year=year) for _ in range(n)]


def test_shared_widening_key_repeats_rows_once_per_thin_group(spark):
    # Thin trims A (2 rows) and B (3 rows) are tracked; C (4 rows) is not.
    rows = trim("2015款 A", 1, "a", 2) + trim("2015款 B", 2, "b", 3) + trim("2015款 C", 3, "c", 4)
    clean = clean_listings(listings(spark, *rows))
    tracked = ids(spark, 1, 2)
    exact = mk.exact_comparables(clean, tracked)
    thin = mk.thin_trim_groups(mk.trim_counts(exact))
    assert mk.comparables(exact, mk.widened_listings(clean, thin)).count() == 5 + 9 + 9
    assert mk.comparables_deduped(clean, tracked, thin).count() == 9
    shared = mk.widening_shared_keys(clean, thin).collect()
    assert [(r.thin_groups, r.rows_per_copy) for r in shared] == [(2, 9)]


def test_threshold_799_is_thin_800_is_not(spark):
    rows = trim("2015款 A", 1, "a", 799) + trim("2015款 B", 2, "b", 800, series="S2")
    clean = clean_listings(listings(spark, *rows))
    counts = mk.trim_counts(mk.exact_comparables(clean, ids(spark, 1, 2)))
    assert [r.model_name for r in mk.thin_trim_groups(counts).collect()] == ["2015款 A"]


def test_tracked_model_without_clean_listing_is_never_widened(spark):
    clean = clean_listings(listings(spark, *trim("2015款 C", 3, "c", 4)))
    exact = mk.exact_comparables(clean, ids(spark, 9))
    thin = mk.thin_trim_groups(mk.trim_counts(exact))
    assert thin.count() == 0
    assert mk.widened_listings(clean, thin).count() == 0
    assert [r.clean_rows for r in mk.tracked_model_coverage(clean, ids(spark, 9)).collect()] == [0]


def test_null_keys(spark):
    rows = (trim("2015款 N", None, "n", 2) + [dict(car_platform="s", id_che300=5, series=None)]
            + [dict(car_platform="u", id_che300=6, series=None)])
    clean = clean_listings(listings(spark, *rows))
    exact = mk.exact_comparables(clean, ids(spark, 5))
    # A NULL model id matches no tracked id.
    assert [r.car_platform for r in exact.collect()] == ["s"]
    counts = mk.trim_counts(exact)
    # NULL series is a tracked series and matches NULL for supply counts...
    supply = mk.tracked_series_listings(clean, mk.tracked_series(counts))
    assert sorted(r.car_platform for r in supply.collect()) == ["s", "u"]
    # ...but a NULL part of a widening key matches nothing.
    assert mk.widened_listings(clean, mk.thin_trim_groups(counts)).count() == 0


def test_age_bands(spark):
    df = listings(spark, *[dict(user_years=D(v)) for v in ("0", "0.75", "0.76", "9.75", "9.9", "10", "10.01")])
    got = [r.user_years_d for r in with_age_band(df).orderBy("user_years").collect()]
    assert got == [None, "(0,0.75]", "(0.75,1.5]", "(9,9.75]", "(9.75,10]", "(9.75,10]", None]


def test_series_counts_sum_to_clean_rows(spark, data_root):
    from autovalue.plans import queries

    d = f"{data_root}/odd"
    clean = queries.clean_listings(spark, d)
    total = queries.series_counts(spark, d).groupBy().sum("count_s").collect()[0][0]
    assert total == clean.count()


def test_single_pass_comparable_set_equals_the_union(spark, data_root):
    from autovalue.plans.inputs import Inputs

    inp = Inputs(spark, f"{data_root}/odd")
    clean = clean_listings(inp.listings)
    tracked = mk.tracked_model_ids(inp.config)
    exact = mk.exact_comparables(clean, tracked)
    thin = mk.thin_trim_groups(mk.trim_counts(exact))
    union = mk.comparables(exact, mk.widened_listings(clean, thin))
    single = mk.comparable_set(clean, tracked, thin)
    assert union.exceptAll(single).count() == 0 and single.exceptAll(union).count() == 0


def test_like_cars_stand_together_in_the_comparable_set(spark):
    rows = [r for i in range(40) for r in trim(f"2015 trim {i * 7 % 4}", i * 7 % 4, f"p{i}", 1, series=f"S{i % 2}")]
    clean = clean_listings(listings(spark, *rows)).repartition(2, "car_platform")
    tracked = ids(spark, 0, 1, 2, 3)
    thin = mk.thin_trim_groups(mk.trim_counts(mk.exact_comparables(clean, tracked)))
    parts = mk.comparable_set(clean, tracked, thin).rdd.map(lambda r: (r.series, r.model_name)).glom().collect()
    assert sum(map(len, parts)) > 40
    assert all(part == sorted(part) for part in parts)
