"""One function per named query, each of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Every function reads whole tables.  Most return a lazy DataFrame; those that
publish (the seven output tables, the reports, exports and streams) write
under the session's work folder (``autovalue.work.dir``, or below
``spark.checkpoint.dir``) and return what they published, read back.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date
from autovalue.operators import audits
from autovalue.operators import fleet as fl
from autovalue.operators import market as mk
from autovalue.operators import prices, repairs, stock
from autovalue.operators.evidence import nearest_listings
from autovalue.operators.fitting import fit_price_model, fitted_auction_factors, fitted_coefficients, lot_requests
from autovalue.operators.joins import spread
from autovalue.operators.listings import clean_listings as _clean
from autovalue.operators.listings import listing_rejects as _rejects
from autovalue.operators.listings import plausible_listings, with_retention
from autovalue.operators.ranges import price_ranges
from autovalue.operators.scoring import linear_scorer
from autovalue.operators.type_names import suggest_types
from autovalue.operators.valuation import (
    FleetValuation,
    adhoc_prices,
    scenario_prices,
)
from autovalue.operators.valuation import sold_price_backtest as _backtest
from autovalue.plans import jobs
from autovalue.plans.inputs import Inputs
from autovalue.schemas import CLEAN_COLUMNS, COMPARABLES_OUT, COMPARABLE_COLUMNS, OUTPUT_SCHEMAS, REQUEST_COLUMNS
from autovalue.sources.csv import export_csv, read_csv_table
from autovalue.sources.workspace import stored, work_root

Day = _dt.date | str


def _published(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Replace ``table`` in the session's primary target, export it as CSV, return what was written."""
    full = jobs.default_publication(spark)
    return replace(full, replicas=()).publish(spark, table, df, OUTPUT_SCHEMAS[table])


def _clean_rows(spark: SparkSession, data_dir: str, as_of: Day) -> DataFrame:
    return _clean(Inputs(spark, data_dir).listings, as_of)


# Market --------------------------------------------------------------------

def clean_listings(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Plausible recent listings with their retention ratio."""
    return _clean_rows(spark, data_dir, as_of)


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its retention ratio, valid or not."""
    return with_retention(Inputs(spark, data_dir).listings).select(*CLEAN_COLUMNS)


def listing_rejects(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Listings dropped by cleaning, with the first rule each fails."""
    return _rejects(Inputs(spark, data_dir).listings, as_of)


def series_counts(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listing count per series; replaces its target table and CSV export."""
    return _published(spark, "series_counts", mk.series_counts(_clean_rows(spark, data_dir, as_of)))


def tracked_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue model ids tracked by some project."""
    return mk.tracked_model_ids(Inputs(spark, data_dir).config)


def _exact(spark: SparkSession, data_dir: str, as_of: Day) -> tuple[Inputs, DataFrame, DataFrame]:
    inp = Inputs(spark, data_dir)
    clean = _clean(inp.listings, as_of)
    return inp, clean, mk.exact_comparables(clean, mk.tracked_model_ids(inp.config))


def exact_comparables(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listings of exactly the tracked models."""
    return _exact(spark, data_dir, as_of)[2]


def trim_counts(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Exact comparable count per trim name, series and transmission."""
    return mk.trim_counts(_exact(spark, data_dir, as_of)[2])


def thin_trim_groups(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                     min_rows: int = 800) -> DataFrame:
    """Tracked trims with fewer than ``min_rows`` comparables."""
    return mk.thin_trim_groups(trim_counts(spark, data_dir, as_of), min_rows)


def widened_listings(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                     min_rows: int = 800) -> DataFrame:
    """Clean listings sharing series, transmission and model year with a thin trim."""
    _, clean, exact = _exact(spark, data_dir, as_of)
    thin = mk.thin_trim_groups(mk.trim_counts(exact), min_rows)
    return mk.widened_listings(clean, thin, cache=True)


def _comparables(spark: SparkSession, data_dir: str, as_of: Day, min_rows: int) -> DataFrame:
    inp, clean, exact = _exact(spark, data_dir, as_of)
    thin = mk.thin_trim_groups(mk.trim_counts(exact), min_rows)
    return mk.comparable_set(clean, mk.tracked_model_ids(inp.config), thin, cache=True)


def comparables(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                min_rows: int = 800) -> DataFrame:
    """Exact comparables plus the widened listings of thin trims; replaces its target table and CSV export."""
    return _published(spark, "comparables", _comparables(spark, data_dir, as_of, min_rows))


def comparables_deduped(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                        min_rows: int = 800) -> DataFrame:
    """The comparable set with each clean listing at most once."""
    inp, clean, exact = _exact(spark, data_dir, as_of)
    thin = mk.thin_trim_groups(mk.trim_counts(exact), min_rows)
    return mk.comparables_deduped(clean, mk.tracked_model_ids(inp.config), thin, cache=True)


def tracked_series(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Series with at least one tracked trim group."""
    return mk.tracked_series(trim_counts(spark, data_dir, as_of))


def tracked_series_listings(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listings of the tracked series."""
    _, clean, exact = _exact(spark, data_dir, as_of)
    return mk.tracked_series_listings(clean, mk.tracked_series(mk.trim_counts(exact)), cache=True)


def province_supply(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listings of tracked series per brand, series and province; replaces its target table and CSV export."""
    return _published(spark, "province_supply", mk.province_supply(tracked_series_listings(spark, data_dir, as_of)))


def widening_shared_keys(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                         min_rows: int = 800) -> DataFrame:
    """Widening keys shared by several thin trims."""
    _, clean, exact = _exact(spark, data_dir, as_of)
    thin = mk.thin_trim_groups(mk.trim_counts(exact), min_rows)
    return mk.widening_shared_keys(clean, thin, cache=True)


def tracked_model_coverage(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listing count of every tracked model id."""
    inp = Inputs(spark, data_dir)
    return mk.tracked_model_coverage(_clean(inp.listings, as_of), mk.tracked_model_ids(inp.config))


def listing_age_bands(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                      min_rows: int = 800) -> DataFrame:
    """Comparables labelled with their age band."""
    return mk.listing_age_bands(_comparables(spark, data_dir, as_of, min_rows))


def retention_by_age_band(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Mean retention per series and age band."""
    return mk.retention_by_age_band(_clean_rows(spark, data_dir, as_of))


def retention_curve_by_series(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                              min_rows: int = 800) -> DataFrame:
    """Retention curve of the comparable set per series and age band."""
    return mk.retention_curve(_comparables(spark, data_dir, as_of, min_rows))


def thin_trim_widening_gain(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                            min_rows: int = 800) -> DataFrame:
    """Exact and widened row counts of every thin trim."""
    _, clean, exact = _exact(spark, data_dir, as_of)
    return mk.widening_gain(clean, stored(mk.thin_trim_groups(mk.trim_counts(exact), min_rows)))


def repaired_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings mended from the catalogue and their city; replaces the table of repaired listings."""
    inp = Inputs(spark, data_dir)
    rows = repairs.repaired_listings(inp.listings, inp.catalog, inp.coefficients)
    return replace(jobs.default_publication(spark), replicas=(), csv_root=None).publish(spark, "repaired_listings", rows, rows.schema)


def listing_price_outliers(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Clean listings priced far off those of the same model and age."""
    return prices.listing_price_outliers(_clean_rows(spark, data_dir, as_of))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of like-for-like asking prices per brand."""
    return prices.market_price_index(plausible_listings(Inputs(spark, data_dir).listings))


def model_variety_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different models on offer per province, by month and over a year, from stored monthly summaries."""
    return jobs.model_variety_trend(spark, data_dir, jobs.default_publication(spark))


def series_comparables_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned listings of every series holding a tracked catalogue model."""
    inp = Inputs(spark, data_dir)
    return mk.series_comparables_raw(inp.listings, inp.config, inp.catalog)


def retention_quantiles_by_series(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Approximate retention quartiles per series."""
    return mk.retention_quantiles_by_series(_clean_rows(spark, data_dir, as_of))


def approx_distinct_models_by_province(spark: SparkSession, data_dir: str,
                                       as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct model count per province."""
    return mk.approx_distinct_models_by_province(_clean_rows(spark, data_dir, as_of))


# Fleet requests --------------------------------------------------------------

def fleet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle status with purchase and sale money."""
    inp = Inputs(spark, data_dir)
    return fl.ledger(inp.fleet, inp.financials)


def mapped_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet vehicles paired with their project's configured models."""
    inp = Inputs(spark, data_dir)
    return fl.map_models(inp.fleet, inp.config)


def unlisted_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet projects outside the known project list."""
    return audits.unlisted_projects(Inputs(spark, data_dir).fleet)


def sold_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of sold vehicles at their sale date."""
    return fl.sold_cohort(mapped_fleet(spark, data_dir))


def stock_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of unsold in-stock vehicles of current models."""
    return fl.stock_cohort(mapped_fleet(spark, data_dir))


def forward_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of unsold vehicles of forward-stock models."""
    return fl.forward_cohort(mapped_fleet(spark, data_dir))


def horizon_requests(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Unsold vehicles' requests at five future valuation dates."""
    return fl.expand_horizon(fl.unsold_cohorts(mapped_fleet(spark, data_dir)), as_of)


def raw_fleet_requests(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """All fleet requests before date repair."""
    return fl.raw_fleet_requests(mapped_fleet(spark, data_dir), as_of)


def reg_date_modes(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Most common requested registration date per model."""
    return fl.reg_date_modes(raw_fleet_requests(spark, data_dir, as_of))


def reg_date_modes_valid(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Most common known registration date per model."""
    return fl.reg_date_modes(raw_fleet_requests(spark, data_dir, as_of), ignore_invalid=True)


def fleet_requests(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Repaired, dated fleet requests with the assumed mileage."""
    return fl.fleet_requests(raw_fleet_requests(spark, data_dir, as_of), as_of, cache=True).select(*REQUEST_COLUMNS)


def sentinel_mode_models(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Models whose modal registration date is unknown or missing."""
    raw = raw_fleet_requests(spark, data_dir, as_of)
    return audits.sentinel_mode_models(raw, fl.reg_date_modes(raw))


def unmapped_fleet_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet vehicles whose type matches no configured model."""
    inp = Inputs(spark, data_dir)
    return audits.unmapped_fleet_cars(inp.fleet, inp.config)


def unmapped_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar configured types for each fleet type that matches none."""
    return suggest_types(unmapped_fleet_cars(spark, data_dir), Inputs(spark, data_dir).config)


def cars_without_financials(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Requested vehicles that lack a financial record."""
    inp = Inputs(spark, data_dir)
    return audits.cars_without_financials(fleet_requests(spark, data_dir, as_of), inp.financials)


def config_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle types mapped to several config rows."""
    return audits.config_fanout(Inputs(spark, data_dir).config)


# Scoring and valuation ------------------------------------------------------

def fleet_scores(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Every fleet request scored in every province."""
    inp = Inputs(spark, data_dir)
    requests = spread(fleet_requests(spark, data_dir, as_of), "car_id", "select_partition_month")
    return linear_scorer(inp.catalog, inp.coefficients)(requests)


def _fleet_valuation(spark: SparkSession, data_dir: str, as_of: Day, coefficients: DataFrame | None = None
                     ) -> tuple[Inputs, FleetValuation]:
    inp = Inputs(spark, data_dir)
    coeffs = inp.coefficients if coefficients is None else coefficients
    scorer = linear_scorer(inp.catalog, coeffs)
    return inp, FleetValuation(stored(jobs.build_fleet_requests(inp, as_of)), scorer, cache=False)


def vehicle_prices(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Mean listing and auction price per vehicle request."""
    return _fleet_valuation(spark, data_dir, as_of)[1].vehicle_prices()


def province_valuation(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Mean model prices per province, weighted by request count; replaces its target table and CSV export."""
    return _published(spark, "province_valuation", _fleet_valuation(spark, data_dir, as_of)[1].province_valuation())


def _vehicle_valuation(spark: SparkSession, data_dir: str, as_of: Day) -> DataFrame:
    inp, valuation = _fleet_valuation(spark, data_dir, as_of)
    return valuation.fleet_valuation(inp.financials)


def fleet_valuation(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Per-vehicle valuation with project and money fields; replaces its target table and CSV export."""
    return _published(spark, "fleet_valuation", _vehicle_valuation(spark, data_dir, as_of))


def fleet_valuation_history(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """The vehicle valuation added to its dated history under the run date; returns this date's rows."""
    return jobs.publish_fleet_history(spark, jobs.default_publication(spark),
                                      _vehicle_valuation(spark, data_dir, as_of), as_of)


def sold_price_backtest(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Predicted against realised sale prices, per project."""
    return _backtest(_vehicle_valuation(spark, data_dir, as_of))


def stock_price_evidence(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` most similar market listings of every unsold vehicle with a known registration date."""
    inp = Inputs(spark, data_dir)
    known = (F.col("is_sold") == 0) & (F.col("select_regDate") != F.lit(fl.UNKNOWN_REG_DATE))
    cars = jobs.build_fleet_requests(inp, as_of).where(known).select("car_id", "select_model_id", "select_regDate")
    return nearest_listings(_clean(inp.listings, as_of), stored(cars.distinct()), k)


def stock_sale_plan(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Best province, margin and price of waiting for every unsold vehicle."""
    inp = Inputs(spark, data_dir)
    requests = jobs.build_fleet_requests(inp, as_of, ["is_sold"])
    return stock.stock_sale_plan(requests, linear_scorer(inp.catalog, inp.coefficients), inp.financials, as_of)


def stock_allocation_plan(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """One province for every unsold vehicle: the highest total value that floods no province's market."""
    inp = Inputs(spark, data_dir)
    requests = jobs.build_fleet_requests(inp, as_of, ["is_sold"])
    scorer = linear_scorer(inp.catalog, inp.coefficients)
    return stock.stock_allocation_plan(requests, scorer, inp.coefficients, _clean(inp.listings, as_of), as_of)


def stock_price_ranges(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF, test_days: int = 90) -> DataFrame:
    """Ranges that hold the auction price four times out of five, for unsold vehicles and recent lots.

    They are learned from the lots sold more than ``test_days`` before the run
    date; the ranges of later lots show how well they hold.
    """
    inp = Inputs(spark, data_dir)
    day = F.lit(as_date(as_of))
    early = F.col("auction_date") < F.date_sub(day, test_days)
    lots = inp.auction_results
    listed = stored(fitted_coefficients(fit_price_model(_clean(inp.listings, as_of)), inp.coefficients))
    model = stored(fitted_auction_factors(listed, lots.where(early), inp.catalog))
    sold = lot_requests(lots.where(early)).withColumnRenamed("_sold_in", "province")

    request = ["select_model_id", "select_regDate", "select_mile", "select_partition_month", "province"]
    tests = lot_requests(lots.where(~early), "lot_id").withColumnsRenamed({"_sold_in": "province", "lot_id": "id"})
    tests = tests.select(F.lit("auction").alias("source"), "id", *request)
    provinces = inp.coefficients.select(F.collect_set("province")).scalar()
    cars = jobs.build_fleet_requests(inp, as_of, ["is_sold"]).where((F.col("is_sold") == 0) & (F.col("select_partition_month") == day))
    cars = cars.drop("is_sold").distinct().withColumn("province", F.explode(provinces))
    wanted = tests.unionByName(cars.select(F.lit("fleet").alias("source"), F.col("car_id").alias("id"), *request))
    return price_ranges(wanted, sold, model, inp.catalog).select("source", "id", "select_model_id", "province", "low", "high")


def stock_value_forecast(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Expected value and margin of each project's unsold stock per valuation date."""
    return stock.stock_value_forecast(_vehicle_valuation(spark, data_dir, as_of))


def refresh_price_coefficients(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Learn and publish the price parameters; returns them unrounded."""
    return jobs.refresh_price_coefficients(spark, data_dir, jobs.default_publication(spark), as_of)


def walk_forward_backtest(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Sold vehicles valued with the parameters known before their sale."""
    return jobs.walk_forward_backtest(spark, data_dir, jobs.default_publication(spark), as_of)


def price_model_fit(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Per-province linear retention coefficients fitted on clean listings."""
    return fit_price_model(_clean_rows(spark, data_dir, as_of))


def fitted_fleet_valuation(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Fleet valuation with coefficients learned from the market."""
    inp = Inputs(spark, data_dir)
    coeffs = stored(fitted_coefficients(fit_price_model(_clean(inp.listings, as_of)), inp.coefficients))
    inp, valuation = _fleet_valuation(spark, data_dir, as_of, coeffs)
    return valuation.fleet_valuation(inp.financials)


def external_price_model(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF,
                         test_days: int = 90) -> DataFrame:
    """Fleet requests and auction lots valued by a price model trained on the market and on auctions.

    Listing prices are fitted on the clean listings, auction prices on the
    lots sold more than ``test_days`` before the run date, so later lots can
    test the model.  Each distinct request of a catalogue model is scored in
    every province.
    """
    inp = Inputs(spark, data_dir)
    listed = stored(fitted_coefficients(fit_price_model(_clean(inp.listings, as_of)), inp.coefficients))
    past = inp.auction_results.where(F.col("auction_date") < F.lit(as_date(as_of) - _dt.timedelta(days=test_days)))
    model = stored(fitted_auction_factors(listed, past, inp.catalog))
    columns = [c for c in REQUEST_COLUMNS if c != "car_id"]
    cars = fleet_requests(spark, data_dir, as_of).select(*columns)
    requests = cars.unionByName(lot_requests(inp.auction_results).select(*columns)).distinct()
    return linear_scorer(inp.catalog, model)(spread(requests, *columns))


def scenario_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario-model requests with the fixed registration date."""
    return fl.scenario_cohort(Inputs(spark, data_dir).config)


def scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario requests at ten dates around the two anchors."""
    return fl.scenario_requests(scenario_cohort(spark, data_dir))


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario requests scored in every province."""
    inp = Inputs(spark, data_dir)
    return linear_scorer(inp.catalog, inp.coefficients)(scenario_requests(spark, data_dir))


def scenario_valuation(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Mean scenario prices per model and valuation year."""
    return scenario_prices(scenario_scores(spark, data_dir), as_of)


def adhoc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc requests scored as given in every province."""
    inp = Inputs(spark, data_dir)
    return linear_scorer(inp.catalog, inp.coefficients)(fl.as_scored_requests(inp.adhoc_requests))


def adhoc_valuation(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Mean ad hoc prices per model name, list price and dates."""
    return adhoc_prices(adhoc_scores(spark, data_dir), as_of)


# Jobs ----------------------------------------------------------------------

def market_report(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Weekly market job; returns the published comparables."""
    return jobs.market_report(spark, data_dir, jobs.default_publication(spark), as_of).comparables


def fleet_report(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Weekly fleet job; returns the published fleet valuation."""
    return jobs.fleet_report(spark, data_dir, jobs.default_publication(spark), as_of).fleet_valuation


def scenario_report(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Scenario job; returns this run's published snapshot."""
    return jobs.scenario_report(spark, data_dir, jobs.default_publication(spark), as_of)


def adhoc_report(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Ad hoc job over the request table; returns this run's published snapshot."""
    return jobs.adhoc_report(spark, data_dir, jobs.default_publication(spark), as_of)


def weekly_refresh(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """All four jobs with one run date; returns the row count of each published table."""
    return jobs.weekly_refresh(spark, data_dir, jobs.default_publication(spark), as_of)


def comparables_csv_export(spark: SparkSession, data_dir: str, as_of: Day = DEFAULT_AS_OF) -> DataFrame:
    """Export the comparable set as header CSV; returns the file read back."""
    path = f"{work_root(spark)}/exports/{uuid4().hex}/comparables"
    export_csv(_comparables(spark, data_dir, as_of, 800).select(*COMPARABLE_COLUMNS), path)
    return read_csv_table(spark, path, COMPARABLES_OUT)
