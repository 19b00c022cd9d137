import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from autovalue.functions import strict_mean
from autovalue.operators.scoring import linear_scorer, pandas_scorer
from autovalue.operators.valuation import FleetValuation, mark_unsold, province_prices, vehicle_prices
from autovalue.plans import queries
from autovalue.plans.inputs import Inputs
from tests.linear_model import linear_model_pandas

SCORES = "k INT, fb DECIMAL(12,4)"


def mean_of(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], SCORES)
    return df.groupBy("k").agg(strict_mean("fb", input_scale=4).alias("m")).collect()[0].m


def test_exact_mean_rounds_half_to_even(spark):
    assert mean_of(spark, [D("1.2450")]) == D("1.24")
    assert mean_of(spark, [D("1.2350")]) == D("1.24")
    assert mean_of(spark, [D("-1.2450")]) == D("-1.24")
    assert mean_of(spark, [D("1.2451"), D("1.2450")]) == D("1.25")


def test_exact_mean_keeps_digits_a_plain_average_loses(spark):
    # The mean is 1.245 plus 0.0001 / 20001, just above the half cent.
    df = spark.range(20001).select(
        F.lit(1).alias("k"),
        F.when(F.col("id") == 0, F.lit(D("1.2451"))).otherwise(F.lit(D("1.2450"))).cast("decimal(12,4)").alias("fb"))
    got = df.groupBy("k").agg(strict_mean("fb", input_scale=4).alias("m")).collect()[0].m
    assert got == D("1.25")


def test_one_missing_score_makes_the_mean_missing(spark):
    assert mean_of(spark, [D("1.0000"), None]) is None


def test_unsold_cars_take_the_auction_price(spark):
    df = spark.createDataFrame([(0, D("8.25"), D("1.00")), (1, D("8.25"), D("1.00")), (None, D("8.25"), D("1.00"))],
                               "is_sold INT, pm_price DECIMAL(12,2), deal_price DECIMAL(14,2)")
    got = [r.deal_price for r in mark_unsold(df).collect()]
    assert got == [D("82500.00"), D("1.00"), D("1.00")]


def test_key_scoring_equals_scoring_every_request(spark, data_root):
    d = f"{data_root}/odd"
    scores = queries.fleet_scores(spark, d)
    assert queries.vehicle_prices(spark, d).exceptAll(vehicle_prices(scores)).count() == 0
    assert vehicle_prices(scores).exceptAll(queries.vehicle_prices(spark, d)).count() == 0
    assert queries.province_valuation(spark, d).exceptAll(province_prices(scores)).count() == 0
    assert province_prices(scores).exceptAll(queries.province_valuation(spark, d)).count() == 0


def test_pandas_adapter_agrees_with_the_column_scorer(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    requests = queries.fleet_requests(spark, f"{data_root}/sf0.001")
    builtin = linear_scorer(inp.catalog, inp.coefficients)(requests)
    model = linear_model_pandas(inp.coefficients.toPandas())
    adapted = pandas_scorer(inp.catalog, model, builtin.schema)(requests)
    assert builtin.count() == adapted.count()
    assert builtin.exceptAll(adapted).count() == 0


def test_fleet_valuation_drops_cars_without_financials(spark, data_root):
    d = f"{data_root}/odd"
    inp = Inputs(spark, d)
    valued = queries.fleet_valuation(spark, d).select("car_id").distinct()
    missing = queries.cars_without_financials(spark, d)
    assert valued.join(missing, "car_id").count() == 0
    assert missing.join(inp.financials, "car_id").count() == 0


def test_scores_share_one_schema(spark, data_root):
    d = f"{data_root}/sf0.001"
    expected = [("select_model_id", "bigint"), ("select_regDate", "date"), ("select_mile", "decimal(10,2)"),
                ("select_partition_month", "date"), ("select_model_name", "string"),
                ("select_model_price", "decimal(12,2)"), ("province", "string"), ("fb", "decimal(12,4)"),
                ("pm", "decimal(12,4)")]
    for df in (queries.adhoc_scores(spark, d), queries.scenario_scores(spark, d),
               queries.fleet_scores(spark, d).drop("car_id")):
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == expected


def test_key_level_valuation_equals_joining_every_vehicle_to_the_ledger(spark, data_root):
    from autovalue.operators.fleet import ledger
    from autovalue.operators.valuation import attach_ledger

    d = f"{data_root}/odd"
    inp = Inputs(spark, d)
    direct = attach_ledger(vehicle_prices(queries.fleet_scores(spark, d)), ledger(inp.fleet, inp.financials))
    keyed = queries.fleet_valuation(spark, d)
    assert direct.columns == keyed.columns
    assert direct.exceptAll(keyed).count() == 0 and keyed.exceptAll(direct).count() == 0


def small_fleet(spark):
    """Requests for one car each: 16 models, each at 25 dates."""
    return spark.range(400).selectExpr(
        "id AS car_id", "id % 16 AS select_model_id", "date_add(DATE'2015-01-01', int(id div 16)) AS select_regDate",
        "DATE'2018-09-17' AS select_partition_month", "CAST(3 AS DECIMAL(10,2)) AS select_mile",
        "'p' AS project_name", "0 AS is_sold", "4 AS operate_status")


def two_provinces(requests):
    return requests.selectExpr(
        "*", "'m' AS select_model_name", "CAST(9 AS DECIMAL(12,2)) AS select_model_price",
        "explode(array('A', 'B')) AS province", "CAST(5 AS DECIMAL(12,4)) AS fb", "CAST(4 AS DECIMAL(12,4)) AS pm")


def test_scores_of_a_model_stay_together(spark):
    valuation = FleetValuation(small_fleet(spark), two_provinces)
    parts = valuation.scores.select("select_model_id").rdd.map(lambda r: r[0]).glom().collect()
    valuation.release()
    assert sum(map(len, parts)) == 800 and len([p for p in parts if p]) > 2
    assert all(sum(model in p for p in parts) <= 2 for model in range(16))


def test_cars_move_once_for_money_and_once_for_prices(spark):
    money = spark.createDataFrame([(1, D("7.00"), None, "A"), (1, D("7.00"), None, "A"), (500, None, None, None)],
                                  "car_id BIGINT, cost DECIMAL(14,2), deal_price DECIMAL(14,2), detection_level STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        valued = FleetValuation(small_fleet(spark), two_provinces, cache=False).fleet_valuation(money)
        plan = valued._jdf.queryExecution().executedPlan().toString()
        rows = valued.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange ") == 4  # cars and money by car, then cars and prices by request
    assert [(r.car_id, r.cost, r.deal_price) for r in rows] == [(1, D("7.00"), D("40000.00"))] * 2
