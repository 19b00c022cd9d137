from autovalue.cli import main
from autovalue.plans import queries


def test_command_line_publishes_the_chosen_jobs(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    counts = dict(main(["--source", d, "--primary", f"{scratch}/p", "--replica", f"{scratch}/r",
                        "--csv", f"{scratch}/c", "--jobs", "market,scenario"], spark=spark))
    assert set(counts) == {"series_counts", "comparables", "province_supply", "scenario_valuation"}
    assert counts["scenario_valuation"] == queries.scenario_valuation(spark, d).count()


def test_command_line_keeps_fleet_history_on_request(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    counts = dict(main(["--source", d, "--primary", f"{scratch}/p", "--jobs", "fleet", "--keep-history"], spark=spark))
    assert counts["fleet_valuation_history"] == counts["fleet_valuation"]


def test_command_line_values_a_request_file(spark, data_root, scratch):
    from autovalue.schemas import OUTPUT_SCHEMAS
    from autovalue.sources import FileTarget

    d = f"{data_root}/sf0.001"
    model = spark.read.parquet(f"{d}/model_catalog.parquet").where("model_price is not null").first()
    with open(f"{scratch}/requests.csv", "w", encoding="utf-8") as file:
        file.write(f"select_mile,select_model_id,select_regDate,select_partition_month\n3.5,{model.car_id},2016-01-01,2018-12-01\n")
    counts = dict(main(["--source", d, "--primary", f"{scratch}/p", "--jobs", "adhoc", "--requests", f"{scratch}/requests.csv"],
                       spark=spark))
    rows = FileTarget(f"{scratch}/p").read(spark, "adhoc_valuation", OUTPUT_SCHEMAS["adhoc_valuation"]).collect()
    assert counts == {"adhoc_valuation": 1} and [r.select_model_name for r in rows] == [model.model_name]


def test_database_addresses_and_properties(scratch):
    from autovalue.cli import read_properties, source_at, target_at
    from autovalue.sources.tables import JdbcDatabase, ParquetFolder
    from autovalue.sources.targets import FileTarget, JdbcTarget

    with open(f"{scratch}/db", "w", encoding="utf-8") as file:
        file.write("# made up for this test\nuser = reader\n\npassword=a=b\n")
    properties = read_properties(f"{scratch}/db")
    assert properties == {"user": "reader", "password": "a=b"} and read_properties(None) == {}
    assert source_at("jdbc:x://h/d", properties) == JdbcDatabase("jdbc:x://h/d", properties)
    assert target_at("jdbc:x://h/d", properties) == JdbcTarget("jdbc:x://h/d", properties)
    assert source_at("s3://b", {}) == ParquetFolder("s3://b") and target_at("s3://b", {}) == FileTarget("s3://b")
