import datetime as dt
from pathlib import Path

import pytest

from autovalue.plans import jobs, queries
from autovalue.schemas import INPUT_SCHEMAS, OUTPUT_SCHEMAS
from autovalue.sources import FileTarget, Publication
from tests.frames import listings


def publication(root):
    return Publication(primary=FileTarget(f"{root}/primary"), replicas=(FileTarget(f"{root}/replica"),),
                       csv_root=f"{root}/csv")


def snapshot(spark, pub, tables):
    out = {}
    for t in tables:
        for name, target in (("primary", pub.primary), ("replica", pub.replicas[0])):
            df = target.read(spark, t, OUTPUT_SCHEMAS[t])
            out[(t, name)] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_weekly_refresh_publishes_every_output_to_both_targets(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    pub = publication(scratch)
    summary = {r.table_name: r.rows for r in jobs.weekly_refresh(spark, d, pub).collect()}
    assert set(summary) == set(OUTPUT_SCHEMAS)
    assert summary["comparables"] == queries.comparables(spark, d).count()
    assert summary["fleet_valuation"] == queries.fleet_valuation(spark, d).count()
    state = snapshot(spark, pub, OUTPUT_SCHEMAS)
    for t in OUTPUT_SCHEMAS:
        assert state[(t, "primary")] == state[(t, "replica")]


def test_restart_after_a_partial_run_equals_one_clean_run(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    clean_pub, rerun_pub = publication(f"{scratch}/clean"), publication(f"{scratch}/rerun")
    jobs.weekly_refresh(spark, d, clean_pub)
    jobs.weekly_refresh(spark, d, rerun_pub, jobs=("market", "scenario"))
    jobs.weekly_refresh(spark, d, rerun_pub)
    jobs.weekly_refresh(spark, d, rerun_pub, jobs=("scenario", "adhoc"))
    assert snapshot(spark, clean_pub, OUTPUT_SCHEMAS) == snapshot(spark, rerun_pub, OUTPUT_SCHEMAS)


def test_empty_inputs_give_empty_tables_with_their_columns(spark, scratch):
    src = f"{scratch}/empty"
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{src}/{name}.parquet")
    pub = publication(f"{scratch}/out")
    summary = {r.table_name: r.rows for r in jobs.weekly_refresh(spark, src, pub, dt.date(2018, 9, 17)).collect()}
    assert summary == {t: 0 for t in OUTPUT_SCHEMAS}
    for t, schema in OUTPUT_SCHEMAS.items():
        assert pub.primary.read(spark, t, schema).columns == schema.names


def test_market_counts_equal_the_separate_queries(spark, data_root, scratch):
    d = f"{data_root}/odd"
    result = jobs.market_report(spark, d, publication(scratch))
    for published, separate in ((result.series_counts, queries.series_counts(spark, d)),
                                (result.province_supply, queries.province_supply(spark, d)),
                                (result.comparables, queries.comparables(spark, d))):
        assert published.exceptAll(separate).count() == 0 and separate.exceptAll(published).count() == 0


def test_output_queries_publish_their_tables(spark, data_root):
    from autovalue.sources.csv import read_csv_table

    d = f"{data_root}/sf0.001"
    pub = jobs.default_publication(spark)
    for name in ("series_counts", "province_supply", "province_valuation"):
        returned = getattr(queries, name)(spark, d)
        stored = pub.primary.read(spark, name, OUTPUT_SCHEMAS[name])
        exported = read_csv_table(spark, f"{pub.csv_root}/{name}", OUTPUT_SCHEMAS[name])
        for other in (stored, exported):
            assert returned.exceptAll(other).count() == 0 and other.exceptAll(returned).count() == 0


def test_fleet_history_keeps_one_copy_per_run_date(spark, data_root, scratch):
    from autovalue.schemas import FLEET_VALUATION_HISTORY_OUT

    d = f"{data_root}/sf0.001"
    pub = publication(scratch)
    first, second = dt.date(2018, 9, 10), dt.date(2018, 9, 17)
    for day in (first, second, second):
        jobs.fleet_report(spark, d, pub, day, keep_history=True)
    history = pub.primary.read(spark, "fleet_valuation_history", FLEET_VALUATION_HISTORY_OUT)
    per_day = {r.add_date: r.n for r in history.groupBy("add_date").count().withColumnRenamed("count", "n").collect()}
    current = pub.primary.read(spark, "fleet_valuation", OUTPUT_SCHEMAS["fleet_valuation"]).count()
    assert per_day == {first: per_day[first], second: current}
    replica = pub.replicas[0].read(spark, "fleet_valuation_history", FLEET_VALUATION_HISTORY_OUT)
    assert replica.exceptAll(history).count() == 0 and history.exceptAll(replica).count() == 0


def test_concurrent_and_sequential_refreshes_publish_the_same(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    together, one_by_one = publication(f"{scratch}/c"), publication(f"{scratch}/s")
    jobs.weekly_refresh(spark, d, together)
    jobs.weekly_refresh(spark, d, one_by_one, concurrent=False)
    assert snapshot(spark, together, OUTPUT_SCHEMAS) == snapshot(spark, one_by_one, OUTPUT_SCHEMAS)


class FailsOnce(FileTarget):
    """A replica whose first write of ``comparables`` fails."""

    failed = []

    def replace(self, df, table):
        if table == "comparables" and not self.failed:
            self.failed.append(table)
            raise OSError("replica out of reach")
        super().replace(df, table)


def test_a_rerun_mends_a_stop_between_primary_and_replica(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    clean, broken = publication(f"{scratch}/clean"), publication(f"{scratch}/broken")
    stopping = Publication(broken.primary, (FailsOnce(broken.replicas[0].root),), broken.csv_root)
    with pytest.raises(OSError, match="out of reach"):
        jobs.weekly_refresh(spark, d, stopping, concurrent=False)
    jobs.weekly_refresh(spark, d, stopping)
    jobs.weekly_refresh(spark, d, clean)
    assert snapshot(spark, clean, OUTPUT_SCHEMAS) == snapshot(spark, broken, OUTPUT_SCHEMAS)


def test_results_stay_readable_after_later_runs(spark, data_root):
    runs = [(f"{data_root}/{d}", day) for d in ("sf0.001", "odd") for day in ("2018-09-17", "2017-09-17")]
    held = [queries.series_counts(spark, *run) for run in runs]
    for run, df in zip(runs, held):
        per_series = queries.clean_listings(spark, *run).groupBy("series").count()
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, per_series.collect()), key=repr)


def test_a_refresh_keeps_its_counts_without_a_copy_of_its_rows(spark, scratch):
    for name, schema in INPUT_SCHEMAS.items():
        rows = listings(spark, {}, {}) if name == "listings" else spark.createDataFrame([], schema)
        rows.write.parquet(f"{scratch}/two/{name}.parquet")
        rows.limit(0).write.parquet(f"{scratch}/none/{name}.parquet")
    spark.conf.set("autovalue.work.dir", f"{scratch}/work")
    try:
        held = queries.weekly_refresh(spark, f"{scratch}/two")
        queries.weekly_refresh(spark, f"{scratch}/none")
    finally:
        spark.conf.unset("autovalue.work.dir")
    assert {r.table_name: r.rows for r in held.collect()} == {t: int(t == "series_counts") for t in OUTPUT_SCHEMAS}
    kept = [spark.read.parquet(str(p)).columns for p in Path(scratch, "work/kept").iterdir()]
    assert kept and not [s.names for s in OUTPUT_SCHEMAS.values() if s.names in kept]
