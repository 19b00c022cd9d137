"""Plan shape: filters reach the scan, no Python runs, small sides are broadcast."""

from autovalue.plans import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filters_reach_the_parquet_scan(spark, data_root):
    text = plan(queries.retention_by_age_band(spark, f"{data_root}/sf0.001"))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    for column in ("update_time", "user_years", "mile"):
        assert column in pushed
    assert "ReadSchema: struct<" in text and "car_platform" not in text.split("ReadSchema: ")[1].split(">")[0]


def test_jobs_run_without_python_workers(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (queries.listing_age_bands(spark, d), queries.sold_price_backtest(spark, d),
               queries.vehicle_prices(spark, d), queries.scenario_valuation(spark, d),
               queries.adhoc_valuation(spark, d), queries.tracked_series_listings(spark, d)):
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in text


def test_small_sides_are_broadcast_so_listings_are_not_shuffled(spark, data_root):
    text = plan(queries.listing_age_bands(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
