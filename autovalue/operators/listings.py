"""Cleaning of market listings.

A listing is kept when its asking price is a plausible share of the list
price, it is neither new nor very old, its mileage is plausible, it was seen
in the last year, and it was not registered long before its model year.
The rules are plain column predicates, so the ones on stored columns reach
the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import age_band, half_even, integer_text, recency_start
from autovalue.schemas import CLEAN_COLUMNS


def with_retention(listings: DataFrame) -> DataFrame:
    """Add ``quotes_p``: asking price over list price, half to even, 2 places.

    NULL when either price is NULL or the list price is 0, never an error.
    """
    ratio = F.try_divide(F.col("quotes"), F.col("model_price"))
    return listings.withColumn("quotes_p", half_even(ratio, 2).try_cast("decimal(10,2)"))


def cleaning_rules(
    as_of: _dt.date | str = DEFAULT_AS_OF,
    retention: tuple[float, float] = (0.05, 0.95),
    age: tuple[float, float] = (0, 10),
    mileage: tuple[float, float] = (0, 50),
    lookback_days: int = 365,
    min_year_gap: int = -2,
) -> list[tuple[str, Column]]:
    """The cleaning rules in the order they are reported, each an open interval.

    ``retention`` applies to the rounded ratio; ``recency`` compares the
    last-seen month with the month ``lookback_days`` before ``as_of``;
    ``model_year`` allows registration at most ``-min_year_gap`` years
    before the model year.
    """
    qp = F.col("quotes_p")
    since = recency_start(as_of, lookback_days)
    since_ts = F.lit(since.isoformat() + " 00:00:00").cast("timestamp_ntz")
    gap = F.year("regDate") - integer_text("model_year")
    return [
        ("retention", (qp > F.lit(retention[0])) & (qp < F.lit(retention[1]))),
        ("age", (F.col("user_years") > F.lit(age[0])) & (F.col("user_years") < F.lit(age[1]))),
        ("mileage", (F.col("mile") > F.lit(mileage[0])) & (F.col("mile") < F.lit(mileage[1]))),
        ("recency", F.col("update_time") >= since_ts),
        ("model_year", gap >= F.lit(min_year_gap)),
    ]


def _rule(name: str, **params) -> Column:
    return dict(cleaning_rules(**params))[name]


def filter_retention(df: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Keep rows whose rounded ``quotes_p`` lies strictly between ``lo`` and ``hi``."""
    return df.where(_rule("retention", retention=(lo, hi)))


def filter_age(df: DataFrame, lo: float = 0, hi: float = 10) -> DataFrame:
    """Keep rows whose ``user_years`` lies strictly between ``lo`` and ``hi``."""
    return df.where(_rule("age", age=(lo, hi)))


def filter_mileage(df: DataFrame, lo: float = 0, hi: float = 50) -> DataFrame:
    """Keep rows whose ``mile`` lies strictly between ``lo`` and ``hi``."""
    return df.where(_rule("mileage", mileage=(lo, hi)))


def filter_recent(df: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Keep rows last seen in a month after the month of ``as_of - days``."""
    return df.where(_rule("recency", as_of=as_of, lookback_days=days))


def filter_model_year(df: DataFrame, min_gap: int = -2) -> DataFrame:
    """Keep rows registered at most ``-min_gap`` years before their (integer) model year."""
    return df.where(_rule("model_year", min_year_gap=min_gap))


def clean_listings(listings: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, **rules) -> DataFrame:
    """Listings passing every cleaning rule, with ``quotes_p``; repeats kept.

    A NULL in any tested value fails its rule.
    """
    df = with_retention(listings)
    for _, predicate in cleaning_rules(as_of, **rules):
        df = df.where(predicate)
    return df.select(*CLEAN_COLUMNS)


def plausible_listings(listings: DataFrame, **rules) -> DataFrame:
    """Listings of any age of record that pass every cleaning rule but recency, with ``quotes_p``."""
    df = with_retention(listings)
    for name, predicate in cleaning_rules(**rules):
        df = df if name == "recency" else df.where(predicate)
    return df.select(*CLEAN_COLUMNS)


def listing_rejects(listings: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF, **rules) -> DataFrame:
    """Listings that cleaning drops, with ``reject_reason``, the first rule failed."""
    df = with_retention(listings)
    reason: Column | None = None
    for name, predicate in cleaning_rules(as_of, **rules):
        failed = ~F.coalesce(predicate, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return df.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull()).select(
        *CLEAN_COLUMNS, "reject_reason"
    )


def with_age_band(df: DataFrame, width: float = 0.75, top: float = 10) -> DataFrame:
    """Add ``user_years_d``, the right-closed age band of ``user_years``."""
    return df.withColumn("user_years_d", age_band("user_years", width, top))
