"""Least-squares fit of the linear retention model on market listings.

For each province, ``quotes_p`` is regressed on ``user_years`` and ``mile``
with an intercept.  The fit needs only nine sums per group, taken exactly
with decimals in one aggregation that also forms the all-province total
(a grouping set), followed by a closed-form 2x2 solve.  No rows are ever
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.functions import years_between
from autovalue.operators.joins import small_side
from autovalue.operators.scoring import SHARE_BOUNDS, priced_requests

#: Relative size below which the normal equations count as singular.
SINGULAR_TOLERANCE = 1e-9


def moments() -> list[Column]:
    """The exact sums that a fit of ``quotes_p`` on ``user_years`` and ``mile`` needs."""
    x1, x2, y = F.col("user_years"), F.col("mile"), F.col("quotes_p")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(x1).alias("s1"),
        F.sum(x2).alias("s2"),
        F.sum(y).alias("sy"),
        F.sum(x1 * x1).alias("s11"),
        F.sum(x2 * x2).alias("s22"),
        F.sum(x1 * x2).alias("s12"),
        F.sum(x1 * y).alias("s1y"),
        F.sum(x2 * y).alias("s2y"),
    ]


def solved(m: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``rows`` and the coefficients of each row of sums; NULL where the fit is not unique."""
    n = F.col("n").cast("decimal(20,0)")

    def centered(a: str, b: str, ab: str) -> Column:
        # n * sum(ab) - sum(a) * sum(b), exact in decimal, then as a double.
        return (n * F.col(ab) - F.col(a) * F.col(b)).cast("double")

    c11 = centered("s1", "s1", "s11")
    c22 = centered("s2", "s2", "s22")
    c12 = centered("s1", "s2", "s12")
    c1y = centered("s1", "sy", "s1y")
    c2y = centered("s2", "sy", "s2y")
    det = c11 * c22 - c12 * c12
    unique = (F.col("n") >= 3) & (c11 > 0) & (c22 > 0) & (det > F.lit(SINGULAR_TOLERANCE) * c11 * c22)
    b1 = (c22 * c1y - c12 * c2y) / det
    b2 = (c11 * c2y - c12 * c1y) / det
    a = (F.col("sy").cast("double") - b1 * F.col("s1").cast("double") - b2 * F.col("s2").cast("double")) / F.col("n")
    return m.select(
        *keys,
        F.col("n").alias("rows"),
        F.when(unique, a).alias("intercept"),
        F.when(unique, b1).alias("per_year"),
        F.when(unique, b2).alias("per_mile"),
    )


def fit_price_model(clean: DataFrame) -> DataFrame:
    """Per-province coefficients, falling back to the all-row fit.

    One row per non-NULL province (``rows`` = its listings) plus one row with
    a NULL province holding the fit over all rows.  A province with fewer
    than 3 rows, or whose fit is not unique, takes the all-row coefficients
    and ``fallback`` is true.
    """
    sums = (
        clean.rollup("province")
        .agg(*moments(), F.grouping_id().alias("_gid"))
        .withColumn("_total", F.col("_gid") == 1)
    )
    fits = small_side(solved(sums, ["province", "_total"]), cache=True)
    # The all-row fit is a single row, read by every province as a scalar
    # subquery value.
    total = fits.where(F.col("_total")).select(F.struct("intercept", "per_year", "per_mile")).scalar()
    per = fits.where(~F.col("_total") & F.col("province").isNotNull())
    own = F.col("intercept").isNotNull()
    provinces = per.select(
        "province",
        "rows",
        F.when(own, F.col("intercept")).otherwise(total["intercept"]).alias("intercept"),
        F.when(own, F.col("per_year")).otherwise(total["per_year"]).alias("per_year"),
        F.when(own, F.col("per_mile")).otherwise(total["per_mile"]).alias("per_mile"),
        (~own).alias("fallback"),
    )
    overall = fits.where(F.col("_total")).select(
        F.lit(None).cast("string").alias("province"),
        "rows",
        "intercept",
        "per_year",
        "per_mile",
        F.lit(False).alias("fallback"),
    )
    return provinces.unionByName(overall)


def fitted_coefficients(fit: DataFrame, coefficients: DataFrame, scale: int = 4) -> DataFrame:
    """Coefficient table whose linear terms come from ``fit``, half even at ``scale`` places.

    Provinces absent from the fit take the all-row fit, and keep their own
    terms where there is none; ``pm_factor`` is kept.
    """
    per = fit.where(F.col("province").isNotNull()).select(
        "province",
        F.col("intercept").alias("_fa"),
        F.col("per_year").alias("_fb1"),
        F.col("per_mile").alias("_fb2"),
    )
    total = fit.where(F.col("province").isNull()).select(F.struct("intercept", "per_year", "per_mile")).scalar()
    joined = coefficients.join(per, "province", "left")

    def pick(own: str, fallback: str) -> Column:
        value = F.coalesce(F.col(own), total[fallback], F.col(fallback))
        return F.bround(value, scale).cast(f"decimal(10,{scale})")

    return joined.select(
        "province",
        pick("_fa", "intercept").alias("intercept"),
        pick("_fb1", "per_year").alias("per_year"),
        pick("_fb2", "per_mile").alias("per_mile"),
        "pm_factor",
    )


def lot_requests(lots: DataFrame, *extra: str) -> DataFrame:
    """Auction lots as valuation requests at the day of their auction, with the ``extra`` columns."""
    return lots.select(
        F.col("id_che300").alias("select_model_id"),
        F.col("regDate").alias("select_regDate"),
        F.col("mile").cast("decimal(10,2)").alias("select_mile"),
        F.col("auction_date").alias("select_partition_month"),
        F.col("province").alias("_sold_in"),
        "auction_price",
        *extra,
    )


def fitted_auction_factors(coefficients: DataFrame, lots: DataFrame, catalog: DataFrame) -> DataFrame:
    """``coefficients`` with the ``pm_factor`` that auction results show.

    A province's factor is the sum of its auction prices over the sum of the
    listing prices that ``coefficients`` give the same lots.  Unsold lots and
    prices below the least share of the list price are left out.  A province
    without lots takes the factor of all lots, or keeps its own if there are none.
    """
    lo, hi = (F.lit(b) for b in SHARE_BOUNDS)
    valued = priced_requests(lot_requests(lots), catalog).join(coefficients, F.col("_sold_in") == F.col("province"))
    age = years_between("select_partition_month", "select_regDate")
    share = F.col("intercept") + F.col("per_year") * age + F.col("per_mile") * F.col("select_mile")
    listed = F.when(share.isNotNull(), F.col("select_model_price") * F.least(F.greatest(share, lo), hi))
    sold = valued.withColumn("_listed", listed).where(
        (F.col("_listed") > 0) & (F.col("auction_price") >= F.col("select_model_price") * lo)
    )
    factors = small_side(
        sold.rollup("_sold_in").agg((F.sum("auction_price") / F.sum("_listed")).cast("double").alias("_factor")),
        cache=True,
    )
    overall = factors.where(F.col("_sold_in").isNull()).select(F.max("_factor")).scalar()
    joined = coefficients.join(factors, F.col("province") == F.col("_sold_in"), "left")
    factor = F.bround(F.coalesce("_factor", overall, F.col("pm_factor").cast("double")), 4).cast("decimal(6,4)")
    return joined.select("province", "intercept", "per_year", "per_mile", factor.alias("pm_factor"))
