import datetime as dt
from decimal import Decimal as D

from autovalue.operators.listings import clean_listings
from autovalue.operators.trained_model import model_provinces, pipeline_scorer, train_retention_model
from autovalue.plans.inputs import Inputs


def test_pipeline_scorer_meets_the_scorer_interface(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    model = train_retention_model(clean_listings(inp.listings))
    provinces = model_provinces(model)
    known = inp.catalog.select("car_id").limit(2).collect()
    requests = spark.createDataFrame(
        [(known[0].car_id, dt.date(2015, 1, 1), D("9.00"), dt.date(2018, 9, 17), 1),
         (known[1].car_id, None, None, dt.date(2018, 9, 17), 2),
         (-1, dt.date(2015, 1, 1), D("9.00"), dt.date(2018, 9, 17), 3)],
        "select_model_id BIGINT, select_regDate DATE, select_mile DECIMAL(10,2), select_partition_month DATE, car_id BIGINT")
    scored = pipeline_scorer(model, inp.catalog)(requests)
    assert scored.columns == ["select_model_id", "select_regDate", "select_mile", "select_partition_month",
                              "select_model_name", "select_model_price", "province", "fb", "pm", "car_id"]
    rows = scored.collect()
    # The unknown model gives nothing; the others one row per province.
    assert len(rows) == 2 * len(provinces)
    assert {r.province for r in rows} == set(provinces)
    for r in rows:
        if r.car_id == 2:
            assert r.fb is None and r.pm is None
        else:
            assert D("0.05") * r.select_model_price <= r.fb <= D("0.95") * r.select_model_price
