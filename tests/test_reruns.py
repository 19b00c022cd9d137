"""Second runs in one session, folder tables, changed run dates and empty exports."""

from collections import Counter

from autovalue.plans import queries as q
from autovalue.sources.csv import export_csv
from autovalue.streaming import listings as streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replaced_inputs_are_read_anew(spark, data_root, scratch):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    tables = ["listings", "project_config"]
    for name in tables:
        read(name).write.parquet(f"{scratch}/{name}.parquet")
    before = rows(q.comparables_deduped(spark, scratch))
    kept = read("project_config").where("id_che300 % 2 = 0")
    kept.write.mode("overwrite").parquet(f"{scratch}/project_config.parquet")
    after = rows(q.comparables_deduped(spark, scratch))
    spark.catalog.clearCache()
    assert after == rows(q.comparables_deduped(spark, scratch))
    assert after != before


def test_streams_read_folder_tables_and_obey_the_run_date(spark, data_root, scratch):
    for name, parts in (("listings", 3), ("project_config", 1)):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    for as_of in ("2018-09-17", "2017-09-17"):
        streamed = streams.streaming_series_counts(spark, scratch, as_of=as_of)
        counted = q.series_counts(spark, scratch, as_of=as_of)
        assert rows(streamed.select("series", "count_s")) == rows(counted.select("series", "count_s"))


def test_an_empty_export_holds_its_header(spark, scratch):
    export_csv(spark.range(0).selectExpr("id", "'x' as name"), f"{scratch}/empty")
    assert [r.value.strip() for r in spark.read.text(f"{scratch}/empty").collect()] == ["id,name"]
