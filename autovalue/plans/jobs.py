"""The four valuation jobs and the weekly refresh that runs them together.

Each job reads its inputs with fixed schemas, builds its results as lazy
plans and publishes them through a :class:`~autovalue.sources.Publication`.
Results used by several outputs are persisted for the length of the job and
released at its end.  One ``as_of`` holds for the whole run; no job reads
the clock.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue import DEFAULT_AS_OF
from autovalue.functions import as_date
from autovalue.operators import fleet as fl
from autovalue.operators import market as mk
from autovalue.operators.listings import clean_listings, plausible_listings
from autovalue.operators.parameters import monthly_parameters, refreshed_coefficients, walk_forward_prices
from autovalue.operators.prices import variety_summaries, variety_trend
from autovalue.operators.scoring import Scorer, linear_scorer
from autovalue.operators.valuation import FleetValuation, adhoc_prices, scenario_prices
from autovalue.plans.inputs import Inputs
from autovalue.schemas import FLEET_VALUATION_HISTORY_OUT, OUTPUT_SCHEMAS, PRICE_COEFFICIENTS
from autovalue.sources.tables import TableSource
from autovalue.sources.targets import FileTarget, Publication
from autovalue.sources.workspace import stored, work_root


def default_publication(spark: SparkSession) -> Publication:
    """Primary and replica file targets and CSV exports under the session's work folder."""
    root = work_root(spark) + "/published"
    return Publication(
        primary=FileTarget(root + "/primary"),
        replicas=(FileTarget(root + "/replica"),),
        csv_root=root + "/csv",
        keep_runs=True,
    )


def publish_all(spark: SparkSession, publication: Publication,
                tables: list[tuple[str, DataFrame]]) -> dict[str, DataFrame]:
    """Publish independent results side by side; returns each table's published rows.

    The results must not depend on one another, and anything they share must
    already be materialised, so the concurrent Spark jobs only read it.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables)), thread_name_prefix="autovalue-publish") as pool:
        futures = {
            name: pool.submit(publication.publish, spark, name, df, OUTPUT_SCHEMAS[name]) for name, df in tables
        }
        return {name: future.result() for name, future in futures.items()}


@dataclass
class MarketResult:
    series_counts: DataFrame
    comparables: DataFrame
    province_supply: DataFrame


def market_report(spark: SparkSession, source: TableSource | str, publication: Publication,
                  as_of: _dt.date | str = DEFAULT_AS_OF, min_rows: int = 800) -> MarketResult:
    """Clean listings, pick and widen comparables, count supply; publish all three.

    The listings are read twice, never cached, and shuffled only as partial
    aggregates: one grouping-set aggregation gives every count (series,
    trims, supply), and one pass with broadcast lookups of the tracked ids
    and thin-trim keys builds the comparable set.
    """
    inp = Inputs(spark, source)
    clean = clean_listings(inp.listings, as_of)
    ids = mk.tracked_model_ids(inp.config)
    counts = mk.MarketCounts(clean, ids)
    try:
        thin = mk.thin_trim_groups(counts.trim_counts(), min_rows)
        # Building the comparable set counts the thin keys, which also
        # materialises the shared counts before the concurrent publications.
        comparable = mk.comparable_set(clean, ids, thin, cache=True)
        out = publish_all(spark, publication, [
            ("comparables", comparable),
            ("series_counts", counts.series_counts()),
            ("province_supply", counts.province_supply()),
        ])
    finally:
        counts.release()
    return MarketResult(out["series_counts"], out["comparables"], out["province_supply"])


@dataclass
class FleetResult:
    fleet_valuation: DataFrame
    province_valuation: DataFrame


def build_fleet_requests(inp: Inputs, as_of: _dt.date | str = DEFAULT_AS_OF,
                         extra: list[str] = fl.CAR_COLUMNS) -> DataFrame:
    """Repaired fleet requests that also carry the ``extra`` fleet columns, by default those of the valuation."""
    mapped = fl.map_models(inp.fleet, inp.config, keep=extra)
    raw = fl.raw_fleet_requests(mapped, as_of, extra=extra)
    return fl.fleet_requests(raw, as_of, cache=True)


def fleet_report(spark: SparkSession, source: TableSource | str, publication: Publication,
                 as_of: _dt.date | str = DEFAULT_AS_OF, scorer: Scorer | None = None,
                 keep_history: bool = False) -> FleetResult:
    """Build, repair and score fleet requests; publish vehicle and province valuations.

    With ``keep_history`` the vehicle valuation is also added to the
    ``fleet_valuation_history`` snapshot table under the run date, copied from
    the published table rather than recomputed.
    """
    inp = Inputs(spark, source)
    scorer = scorer or linear_scorer(inp.catalog, inp.coefficients)
    valuation = FleetValuation(build_fleet_requests(inp, as_of), scorer)
    try:
        # The kept scores are already materialised; both outputs only read them.
        out = publish_all(spark, publication, [
            ("fleet_valuation", valuation.fleet_valuation(inp.financials)),
            ("province_valuation", valuation.province_valuation()),
        ])
        fleet_out, prov = out["fleet_valuation"], out["province_valuation"]
    finally:
        valuation.release()
    if keep_history:
        publish_fleet_history(spark, publication, fleet_out, as_of)
    return FleetResult(fleet_out, prov)


def publish_fleet_history(spark: SparkSession, publication: Publication, valuation: DataFrame,
                          as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Replace the run date's snapshot of ``fleet_valuation_history``; other dates stay."""
    day = as_date(as_of)
    stamped = valuation.withColumn("add_date", F.lit(day))
    return publication.publish(spark, "fleet_valuation_history", stamped, FLEET_VALUATION_HISTORY_OUT, as_of=day)


def scenario_valuation_rows(inp: Inputs, as_of: _dt.date | str = DEFAULT_AS_OF,
                            scorer: Scorer | None = None) -> DataFrame:
    scorer = scorer or linear_scorer(inp.catalog, inp.coefficients)
    requests = fl.scenario_requests(fl.scenario_cohort(inp.config))
    return scenario_prices(scorer(requests), as_of)


def scenario_report(spark: SparkSession, source: TableSource | str, publication: Publication,
                    as_of: _dt.date | str = DEFAULT_AS_OF, scorer: Scorer | None = None) -> DataFrame:
    """Value scenario models around mid-2019 and mid-2020; replace the ``as_of`` snapshot."""
    inp = Inputs(spark, source)
    rows = scenario_valuation_rows(inp, as_of, scorer)
    return publication.publish(spark, "scenario_valuation", rows, OUTPUT_SCHEMAS["scenario_valuation"],
                               as_of=as_date(as_of))


def adhoc_report(spark: SparkSession, source: TableSource | str, publication: Publication,
                 as_of: _dt.date | str = DEFAULT_AS_OF, requests: DataFrame | None = None,
                 scorer: Scorer | None = None) -> DataFrame:
    """Value requests as given (no repair, no assumed mileage); replace the ``as_of`` snapshot.

    ``requests`` defaults to the source's ``adhoc_requests`` table; pass the
    result of :func:`~autovalue.sources.read_requests_csv` to value a file.
    """
    inp = Inputs(spark, source)
    scorer = scorer or linear_scorer(inp.catalog, inp.coefficients)
    reqs = fl.as_scored_requests(inp.adhoc_requests if requests is None else requests)
    rows = adhoc_prices(scorer(reqs), as_of)
    return publication.publish(spark, "adhoc_valuation", rows, OUTPUT_SCHEMAS["adhoc_valuation"],
                               as_of=as_date(as_of))


def refresh_price_coefficients(spark: SparkSession, source: TableSource | str, publication: Publication,
                               as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Learn the price parameters and replace the ``price_coefficients`` table with them, rounded to its types.

    The run may read the table that it replaces: the new rows are kept first.
    Returns them unrounded, with the number of auction lots behind each.
    """
    inp = Inputs(spark, source)
    clean = clean_listings(inp.listings, as_of)
    rows = stored(refreshed_coefficients(clean, inp.auction_results, inp.catalog, inp.coefficients, as_of))
    typed = [F.bround(f.name, 4).cast(f.dataType).alias(f.name) if f.name != "province" else F.col(f.name) for f in PRICE_COEFFICIENTS]
    publication.publish(spark, "price_coefficients", rows.select(*typed), PRICE_COEFFICIENTS)
    return rows


def walk_forward_backtest(spark: SparkSession, source: TableSource | str, publication: Publication,
                          as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Value each sold car with the parameters known before its sale, next to the price it fetched.

    The parameters of every month are also stored as dated snapshots of
    ``price_parameters``.
    """
    inp = Inputs(spark, source)
    learned = monthly_parameters(plausible_listings(inp.listings), inp.auction_results, inp.catalog, inp.coefficients, as_of)
    parameters = stored(learned)
    publication.primary.replace_snapshots(parameters, "price_parameters", "params_date")
    sold = build_fleet_requests(inp, as_of, ["is_sold", "sell_time"]).where("is_sold = 1 AND sell_time IS NOT NULL")
    sales = sold.select(
        "car_id", "select_model_id", "select_regDate", "select_mile", F.col("sell_time").cast("date").alias("sale_date")
    ).distinct()
    money = inp.financials.select("car_id", "deal_price").distinct()
    return walk_forward_prices(sales, parameters, inp.catalog).join(money, "car_id", "left").select(
        "car_id", "select_model_id", "sale_date", "params_date", "predicted_price", "deal_price"
    )


def model_variety_trend(spark: SparkSession, source: TableSource | str, publication: Publication) -> DataFrame:
    """Store each month's summary of the models on offer and follow their number from the stored ones."""
    summaries = variety_summaries(plausible_listings(Inputs(spark, source).listings))
    schema = summaries.schema
    publication.primary.replace_snapshots(summaries, "model_variety", "month")
    return variety_trend(stored(publication.primary.read(spark, "model_variety", schema)))


JOBS = ("market", "fleet", "scenario", "adhoc")


def weekly_refresh(spark: SparkSession, source: TableSource | str, publication: Publication,
                   as_of: _dt.date | str = DEFAULT_AS_OF, jobs: tuple[str, ...] = JOBS,
                   scorer: Scorer | None = None, keep_history: bool = False,
                   concurrent: bool = True, requests: DataFrame | None = None) -> DataFrame:
    """Run the chosen jobs with one run date and publish their seven outputs.

    The jobs read shared inputs but write disjoint tables, so with
    ``concurrent`` they are submitted from separate threads and Spark runs
    their stages side by side, filling the cluster when one job's stages
    cannot.  Every publication replaces its target or its run-date snapshot,
    so after a stop part-way through, running again with the same ``as_of``
    leaves every target exactly as one clean run would.  With
    ``keep_history`` the fleet valuation is also kept as a dated snapshot.
    The ad hoc job values ``requests`` if given, else the source's table.
    Returns one row per published table with its row count in the primary
    target, counted before this returns.  So the published rows need no copy of
    their own, whatever ``keep_runs`` of the publication says.
    """
    day = as_date(as_of)
    publication = replace(publication, keep_runs=False)
    for job in jobs:
        if job not in JOBS:
            raise ValueError(f"unknown job {job!r}")

    def run(job: str) -> dict[str, DataFrame]:
        if job == "market":
            m = market_report(spark, source, publication, day)
            return dict(series_counts=m.series_counts, comparables=m.comparables, province_supply=m.province_supply)
        if job == "fleet":
            f = fleet_report(spark, source, publication, day, scorer, keep_history)
            out = dict(fleet_valuation=f.fleet_valuation, province_valuation=f.province_valuation)
            if keep_history:
                out["fleet_valuation_history"] = publication.primary.read(
                    spark, "fleet_valuation_history", FLEET_VALUATION_HISTORY_OUT
                ).where(F.col("add_date") == F.lit(day))
            return out
        if job == "scenario":
            return dict(scenario_valuation=scenario_report(spark, source, publication, day, scorer))
        return dict(adhoc_valuation=adhoc_report(spark, source, publication, day, requests, scorer))

    published: dict[str, DataFrame] = {}
    if concurrent and len(jobs) > 1:
        with ThreadPoolExecutor(max_workers=len(jobs), thread_name_prefix="autovalue-job") as pool:
            for result in pool.map(run, jobs):
                published.update(result)
    else:
        for job in jobs:
            published.update(run(job))
    return stored(summarize(published, day))


def summarize(published: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """One row per published table: its name, the run date and its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(as_of).alias("as_of"), "rows"
        )
        for name, df in published.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
