import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from autovalue.schemas import COMPARABLES_OUT, OUTPUT_SCHEMAS
from autovalue.sources import FileTarget, Publication, export_csv, read_csv_table, read_requests_csv, read_table
from autovalue.sources.csv import FILE_ROWS


def test_csv_export_quotes_only_when_needed_and_round_trips(spark, scratch):
    # Made-up text values exercising every quoting rule.
    texts = ["a,b", 'say "hi"', "two\r\nlines", "lf\nonly", "cr\ronly", "", None, " padded ", "plain"]
    base = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id_che300 BIGINT, series STRING")
    df = base.select(
        *[F.col(c).alias(c) if c in ("id_che300", "series") else F.lit(None).cast(COMPARABLES_OUT[c].dataType).alias(c)
          for c in COMPARABLES_OUT.names]
    ).withColumn("update_time", F.lit("2018-09-01 07:08:09").cast("timestamp_ntz")).withColumn(
        "regDate", F.lit(dt.date(2015, 6, 1))).withColumn("quotes", F.lit(D("12.50")).cast("decimal(12,2)"))
    path = f"{scratch}/export"
    export_csv(df.coalesce(1), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    raw = open(f"{path}/{files[0]}", "rb").read().decode("utf-8")
    lines = raw.split("\r\n")
    assert lines[0] == ",".join(COMPARABLES_OUT.names)
    assert '"a,b"' in raw and '"say ""hi"""' in raw and '"two\r\nlines"' in raw and '"lf\nonly"' in raw
    assert ',"",' in raw and ", padded ," in raw
    assert "2018-09-01 07:08:09" in raw and "2015-06-01" in raw and "12.50" in raw
    back = read_csv_table(spark, path, COMPARABLES_OUT)
    assert sorted(back.select("id_che300", "series").collect()) == sorted(base.collect())
    assert back.exceptAll(df).count() == 0


def test_fractions_of_a_second_survive_a_csv_export(spark, scratch):
    times = ["2018-09-01 07:08:09", "2018-09-01 07:08:09.25", "2018-09-01 07:08:09.000001", None]
    df = spark.createDataFrame([(t, 1) for t in times], "t string, n int").select(F.col("t").cast("timestamp_ntz"), "n")
    export_csv(df.coalesce(1), f"{scratch}/times")
    part = next(f for f in os.listdir(f"{scratch}/times") if f.startswith("part-"))
    assert open(f"{scratch}/times/{part}", encoding="utf-8", newline="").read().split("\r\n")[1:5] == [f"{t or ''},1" for t in times]
    assert read_csv_table(spark, f"{scratch}/times", df.schema).exceptAll(df).isEmpty()


def test_parts_of_dates_in_a_request_file_are_no_dates(spark, scratch):
    with open(f"{scratch}/requests.csv", "w", encoding="utf-8") as f:
        f.write("select_model_id,select_regDate,select_mile,select_partition_month\n")
        f.write("1,2015,1,2018-09\n2, 2015-06-01 ,2,2018-9-1\n3,2015-02-30,3,2018-09-01 10:00:00\n")
    got = [(r.select_regDate, r.select_partition_month) for r in read_requests_csv(spark, f"{scratch}/requests.csv").collect()]
    assert got == [(None, None), (dt.date(2015, 6, 1), None), (None, None)]


def test_request_file_columns_match_by_name(spark, scratch):
    path = f"{scratch}/requests.csv"
    # Made-up request lines, in a different column order, with empty and bad fields.
    with open(path, "w", encoding="utf-8") as f:
        f.write("select_partition_month,select_mile,select_model_id,select_regDate\n")
        f.write("2019-01-31,3.50,1004,2015-06-01\n")
        f.write(",,1005,\n")
        f.write("not a date,x,,2015-13-01\n")
    got = read_requests_csv(spark, path).collect()
    assert [tuple(r) for r in got] == [
        (1004, dt.date(2015, 6, 1), D("3.50"), dt.date(2019, 1, 31)),
        (1005, None, None, None),
        (None, None, None, None),
    ]


def test_parquet_inputs_are_matched_by_name(spark, scratch):
    df = spark.createDataFrame([(D("1.00"), 5, "s", "n")], "model_price DECIMAL(12,2), car_id BIGINT, car_series1 STRING, model_name STRING")
    df.write.parquet(f"{scratch}/model_catalog.parquet")
    got = read_table(spark, scratch, "model_catalog").collect()
    assert [tuple(r) for r in got] == [(5, "s", "n", D("1.00"))]


def test_snapshot_replaces_only_its_date_and_is_idempotent(spark, scratch):
    schema = OUTPUT_SCHEMAS["scenario_valuation"]
    pub = Publication(primary=FileTarget(f"{scratch}/primary"), replicas=(FileTarget(f"{scratch}/replica"),))

    def rows(day, price):
        return spark.createDataFrame([(1, "m", D("10.00"), dt.date(2018, 7, 1), "2019", D(price), D(price), day)], schema)

    d1, d2 = dt.date(2018, 9, 17), dt.date(2018, 9, 24)
    pub.publish(spark, "scenario_valuation", rows(d1, "1.00"), schema, as_of=d1)
    pub.publish(spark, "scenario_valuation", rows(d1, "2.00"), schema, as_of=d1)
    pub.publish(spark, "scenario_valuation", rows(d2, "3.00"), schema, as_of=d2)
    for target in (pub.primary, pub.replicas[0]):
        got = sorted((r.add_date, r.fb_price) for r in target.read(spark, "scenario_valuation", schema).collect())
        assert got == [(d1, D("2.00")), (d2, D("3.00"))]
    # An empty result still clears its date.
    pub.publish(spark, "scenario_valuation", rows(d1, "1.00").limit(0), schema, as_of=d1)
    got = [r.add_date for r in pub.primary.read(spark, "scenario_valuation", schema).collect()]
    assert got == [d2]


def test_replace_overwrites_the_whole_table(spark, scratch):
    schema = OUTPUT_SCHEMAS["series_counts"]
    pub = Publication(primary=FileTarget(f"{scratch}/t"), csv_root=f"{scratch}/csv")
    pub.publish(spark, "series_counts", spark.createDataFrame([("a", 1), ("b", 2)], schema), schema)
    out = pub.publish(spark, "series_counts", spark.createDataFrame([("c", 3)], schema), schema)
    assert [tuple(r) for r in out.collect()] == [("c", 3)]
    assert [tuple(r) for r in read_csv_table(spark, f"{scratch}/csv/series_counts", schema).collect()] == [("c", 3)]


def test_every_part_file_starts_with_the_header(spark, scratch):
    schema = OUTPUT_SCHEMAS["series_counts"]
    df = spark.createDataFrame([(f"s{i}", i) for i in range(30)], schema).repartition(3)
    export_csv(df, f"{scratch}/parts")
    parts = [f for f in os.listdir(f"{scratch}/parts") if f.startswith("part-")]
    assert len(parts) == 3
    total = 0
    for name in parts:
        lines = open(f"{scratch}/parts/{name}", "rb").read().decode("utf-8").split("\r\n")
        assert lines[0] == "series,count_s" and lines[-1] == ""
        total += len(lines) - 2
    assert total == 30
    assert read_csv_table(spark, f"{scratch}/parts", schema).count() == 30


def test_a_large_partition_becomes_several_files(spark, scratch):
    df = spark.range(2 * FILE_ROWS + 5).selectExpr("id", "'a\\nb' AS name").coalesce(1)
    export_csv(df, f"{scratch}/large")
    firsts, sizes = [], []
    for name in sorted(f for f in os.listdir(f"{scratch}/large") if f.startswith("part-")):
        lines = open(f"{scratch}/large/{name}", "rb").read().decode("utf-8").split("\r\n")
        assert lines[0] == "id,name" and lines[-1] == ""
        firsts.append(lines[1])
        sizes.append(len(lines) - 2)
    assert sizes == [FILE_ROWS, FILE_ROWS, 5] and firsts == [f'{i * FILE_ROWS},"a\nb"' for i in range(3)]
    back = read_csv_table(spark, f"{scratch}/large", df.schema)
    assert back.selectExpr("count(*)", "count(distinct id)", "count_if(name = 'a\\nb')").first() == (2 * FILE_ROWS + 5,) * 3


def test_ordered_export_sorts_rows_across_files(spark, scratch):
    schema = OUTPUT_SCHEMAS["series_counts"]
    df = spark.createDataFrame([(f"s{i:02d}", 40 - i) for i in range(40)], schema).repartition(4)
    export_csv(df, f"{scratch}/ordered", order_by=["count_s"])
    rows = []
    for name in sorted(f for f in os.listdir(f"{scratch}/ordered") if f.startswith("part-")):
        lines = open(f"{scratch}/ordered/{name}", "rb").read().decode("utf-8").split("\r\n")
        assert lines[0] == "series,count_s"
        rows += [int(line.split(",")[1]) for line in lines[1:] if line]
    assert rows == sorted(rows) and len(rows) == 40
