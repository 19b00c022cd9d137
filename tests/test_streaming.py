import os

from autovalue.plans import queries
from autovalue.plans.inputs import Inputs
from autovalue.streaming import (
    current_province_supply,
    current_series_counts,
    listings_stream,
    read_clean_sink,
    run_clean_listings,
    run_province_supply,
    run_series_counts,
)


def split_listings(spark, data_dir, folder, parts=6):
    """Write the listings as several files, oldest update times last."""
    listings = Inputs(spark, data_dir).listings.orderBy("update_time", ascending=False)
    listings.repartitionByRange(parts, "update_time").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def stage(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        os.link(f"{src}/{n}", f"{dst}/{n}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_survive_a_restart_and_equal_the_batch_results(spark, data_root, scratch):
    d = f"{data_root}/odd"
    files = split_listings(spark, d, f"{scratch}/all")
    incoming = f"{scratch}/incoming"
    cfg = Inputs(spark, d).config

    def run_all():
        stream = lambda: listings_stream(spark, incoming, max_files_per_trigger=2)
        run_clean_listings(stream(), f"{scratch}/sink", f"{scratch}/ck_clean")
        run_series_counts(stream(), f"{scratch}/log_series", f"{scratch}/ck_series")
        run_province_supply(stream(), cfg, f"{scratch}/log_supply", f"{scratch}/ck_supply")

    stage(f"{scratch}/all", incoming, files[:3])
    run_all()
    stage(f"{scratch}/all", incoming, files[3:])
    run_all()
    run_all()
    assert same(read_clean_sink(spark, f"{scratch}/sink"), queries.clean_listings(spark, d))
    assert same(current_series_counts(spark, f"{scratch}/log_series"), queries.series_counts(spark, d))
    assert same(current_province_supply(spark, f"{scratch}/log_supply"), queries.province_supply(spark, d))


def test_counts_are_empty_before_the_first_batch(spark, data_root, scratch):
    os.makedirs(f"{scratch}/empty_source")
    cfg = Inputs(spark, f"{data_root}/sf0.001").config
    run_series_counts(listings_stream(spark, f"{scratch}/empty_source"), f"{scratch}/log_s", f"{scratch}/ck_s")
    run_province_supply(listings_stream(spark, f"{scratch}/empty_source"), cfg, f"{scratch}/log_p", f"{scratch}/ck_p")
    series = current_series_counts(spark, f"{scratch}/log_s")
    supply = current_province_supply(spark, f"{scratch}/log_p")
    assert series.count() == 0 and series.columns == ["series", "count_s"]
    assert supply.count() == 0 and supply.columns == ["brand", "series", "province", "count_n"]
