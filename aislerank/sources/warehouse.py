"""Storage-independent access to the retail input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from aislerank.functions.dates import date_id, parse_date_id
from aislerank.functions.labels import LABELS, METRICS
from aislerank.session import run_concurrently
from aislerank.sources.database import Database
from aislerank.sources.schemas import InputError, conform_to_schema


class Warehouse:
    """Loads input tables by name, validating each against its declared schema on first use.

    `loader` maps a table name to a DataFrame; `Warehouse(spark, spark.table)` reads tables from
    the current catalog database.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open a directory of `<table>.parquet` or a JDBC URL. A Warehouse is returned as is."""
        if isinstance(source, Warehouse):
            return source
        if str(source).startswith("jdbc:"):
            return cls(spark, Database(spark, source).read)
        return cls(spark, lambda name: spark.read.parquet(f"{source}/{name}.parquet"))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._load(name), name)
        return self._tables[name]

    def with_table(self, name: str, df: DataFrame) -> Warehouse:
        """Return a new warehouse with the table `name` overridden by `df`."""
        return Warehouse(
            self.spark,
            lambda requested: df if requested == name else self.table(requested),
        )

    @property
    def sales(self) -> DataFrame:
        return self.table("sales_order_item")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    def today(self) -> date:
        """Return the reference date of the date dimension, where `day_lag` is 0."""
        row = self.table("dim_date").filter("day_lag = 0").first()
        if row is None:
            raise InputError("dim_date: no day has day_lag 0")
        return parse_date_id(row.date_id)

    def days_earlier(self, days: Sequence[date], lag: int) -> list[date]:
        """Look up the date `lag` days before each of `days` in the date dimension.

        The dates are collected as literals so the date filter is pushed down to the sales scan.
        """
        date_rows = (
            self.table("dim_date")
            .filter(col("date_id") <= date_id(max(days)))
            .orderBy(desc("date_id"))
            .take((max(days) - min(days)).days + lag + 1)
        )
        lag_by_date_id = {row.date_id: row.day_lag for row in date_rows}
        date_id_by_lag = {row.day_lag: row.date_id for row in date_rows}
        try:
            return [
                parse_date_id(date_id_by_lag[lag_by_date_id[date_id(day)] + lag])
                for day in days
            ]
        except KeyError:
            raise InputError(
                f"dim_date: must reach from {lag} days before {min(days)} to {max(days)}"
            ) from None

    @cached_property
    def score_digits(self) -> dict[str, list[str]]:
        """The segment ID digit for each label, by metric; "" if the label has no score."""
        tasks = [partial(self._digits_of, metric) for metric in METRICS]
        return dict(zip(METRICS, run_concurrently(self.spark, *tasks)))

    def _digits_of(self, metric: str) -> list[str]:
        table = f"dim_{metric}"
        rows = (
            self.table(table).filter(f"{metric}_id IN {LABELS}").take(len(LABELS) + 1)
        )
        if sorted(label for label, _ in rows) != list(LABELS):
            raise InputError(
                f"{table}: needs exactly one row for each of the labels {LABELS}"
            )
        digits = {label: score or "" for label, score in rows}
        if not set(digits.values()) <= {"", *"0123456789"}:
            raise InputError(f"{table}: a score must be one digit or null")
        return [digits[label] for label in LABELS]


Source = str | Warehouse
