import math

import numpy as np

from autovalue.plans import queries


def test_quartiles_lie_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/odd"
    clean = queries.clean_listings(spark, d).toPandas()
    for r in queries.retention_quantiles_by_series(spark, d).collect():
        group = clean[clean.series.isna()] if r.series is None else clean[clean.series == r.series]
        values = sorted(group.quotes_p)
        n = len(values)
        assert n == r.listings
        for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_distinct_models_within_five_percent(spark, data_root):
    d = f"{data_root}/odd"
    clean = queries.clean_listings(spark, d).toPandas()
    for r in queries.approx_distinct_models_by_province(spark, d).collect():
        group = clean[clean.province.isna()] if r.province is None else clean[clean.province == r.province]
        exact = group.id_che300.dropna().nunique()
        assert abs(r.models - exact) <= 0.05 * exact


def test_fit_matches_least_squares_and_falls_back_when_not_unique(spark, data_root):
    d = f"{data_root}/odd"
    clean = queries.clean_listings(spark, d).toPandas()

    def solve(df):
        x = np.column_stack([np.ones(len(df)), df.user_years.astype(float), df.mile.astype(float)])
        if len(df) < 3 or np.linalg.matrix_rank(x) < 3:
            return None
        return np.linalg.lstsq(x, df.quotes_p.astype(float), rcond=None)[0]

    overall = solve(clean)
    for r in queries.price_model_fit(spark, d).collect():
        got = np.array([r.intercept, r.per_year, r.per_mile])
        if r.province is None:
            assert r.rows == len(clean) and np.allclose(got, overall, atol=1e-9)
            continue
        own = solve(clean[clean.province == r.province])
        assert r.fallback == (own is None)
        assert np.allclose(got, overall if own is None else own, atol=1e-7)


def test_fitted_valuation_keeps_every_non_price_column(spark, data_root):
    d = f"{data_root}/sf0.001"
    fixed = queries.fleet_valuation(spark, d).drop("fb_price", "pm_price", "deal_price")
    fitted = queries.fitted_fleet_valuation(spark, d).drop("fb_price", "pm_price", "deal_price")
    assert fixed.exceptAll(fitted).count() == 0 and fitted.exceptAll(fixed).count() == 0
