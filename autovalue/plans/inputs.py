"""Lazy access to the input tables of one run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from autovalue.sources.tables import TableSource, read_table


class Inputs:
    """The input tables of a source, each read once with its fixed schema."""

    def __init__(self, spark: SparkSession, source: TableSource | str):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def config(self) -> DataFrame:
        return self.table("project_config")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("model_catalog")

    @cached_property
    def coefficients(self) -> DataFrame:
        return self.table("price_coefficients")

    @cached_property
    def fleet(self) -> DataFrame:
        return self.table("fleet")

    @cached_property
    def financials(self) -> DataFrame:
        return self.table("financials")

    @cached_property
    def adhoc_requests(self) -> DataFrame:
        return self.table("adhoc_requests")

    @cached_property
    def auction_results(self) -> DataFrame:
        return self.table("auction_results")
