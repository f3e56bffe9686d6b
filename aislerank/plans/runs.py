"""Store, load and compare scoring runs over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from aislerank.functions.dates import date_id, parse_date_id
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import ScoringScheme, score
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.tables import PartitionPaths, Table
from aislerank.sources.schemas import InputError
from aislerank.sources.warehouse import Warehouse

# Column name mappings between the scoring steps and the published tables.
PUBLISHED_NAMES = {"category_level1": "category_level1_id"}
SCORING_NAMES = {published: name for name, published in PUBLISHED_NAMES.items()}


class Snapshots:
    """The stored runs of one scoring scheme, partitioned by run day.

    The latest partition is the current result. Earlier partitions are retained so that a rerun sees
    the same previous run as the original attempt. Each run is tagged with its scoring rules and the
    run day that its `prev_` columns come from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scheme: ScoringScheme,
        settings: Settings = DEFAULT_SETTINGS,
        series: str = "snapshot",
    ):
        self.scheme = scheme
        self._name = f"rfm_{series}_{scheme.name}"
        self._settings = settings
        self.table = Table(
            spark, f"{folder}/{self._name}", "date_id", settings.rows_per_file
        )

    def days(self) -> list[date]:
        return [parse_date_id(value) for value in self.table.partitions()]

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the published rows for `days`, skipping days that are not stored."""
        return self.table.read(map(date_id, days))

    def current(self) -> DataFrame:
        return self.read(self.days()[-1:])

    def scores(self, days: Sequence[date]) -> DataFrame:
        """Read stored runs with the schema that `score` returns."""
        return (
            self.read(days)
            .withColumnsRenamed(SCORING_NAMES)
            .selectExpr(*self.scheme.columns)
        )

    def day_before(self, day: date) -> date | None:
        """Return the latest stored run day before `day`, if any."""
        return max(
            (stored_day for stored_day in self.days() if stored_day < day), default=None
        )

    def predecessor(self, day: date) -> date | None:
        """Return the run day that supplied the previous segments for the stored run of `day`."""
        previous = self.table.head().tags.get(f"run_{date_id(day)}", {}).get("previous")
        return previous and parse_date_id(previous)

    def check_rules(self, days: Sequence[date]) -> None:
        """Raise `InputError` if the stored rules for any of `days` differ from the settings."""
        tags = self.table.head().tags
        expected = self._settings.scoring_rules
        for day in days:
            rules = tags.get(f"run_{date_id(day)}", {}).get("rules", expected)
            if mismatched := {
                name: rule for name, rule in rules.items() if rule != expected[name]
            }:
                raise InputError(
                    f"{self._name}: the run of {day} was scored with {mismatched}"
                )

    def snapshot(self, scores: DataFrame, day: date) -> DataFrame:
        """Build the rows to publish for `day`, with `prev_` columns from the prior stored run."""
        previous_day = self.day_before(day)
        previous = self.scores([previous_day]) if previous_day else scores.limit(0)
        snapshot = with_previous_scores(
            filter_by_run_day(scores, day), previous, self.scheme
        )
        return snapshot.withColumnsRenamed(PUBLISHED_NAMES)

    def publish(self, scores: DataFrame, day: date) -> None:
        """Atomically write or overwrite the run for `day`."""
        snapshot = self.snapshot(scores, day)
        self.commit(
            snapshot.schema, self.table.write(snapshot), {day: self.day_before(day)}
        )

    def commit(
        self,
        schema: StructType,
        partition_paths: PartitionPaths,
        predecessors: Mapping[date, date | None],
    ) -> None:
        """Commit `partition_paths` as the runs for the days in `predecessors`; update the view."""
        head = self.table.head()
        rules = self._settings.scoring_rules
        cleared_partitions = {str(date_id(day)): [] for day in predecessors}
        tags = {
            f"run_{date_id(day)}": {
                "rules": rules,
                "previous": previous_day and date_id(previous_day),
            }
            for day, previous_day in predecessors.items()
        }
        self.table.commit(
            head, schema, head.pieces | cleared_partitions | partition_paths, tags
        )
        if view := self._settings.view(self._name):
            self.table.expose(view, self.table.partitions()[-1:])


def filter_by_run_day(scores: DataFrame, day: date) -> DataFrame:
    return scores.filter(f"date_id = {date_id(day)}")


def with_previous_scores(
    current: DataFrame, previous: DataFrame, scheme: ScoringScheme
) -> DataFrame:
    """Add the scheme's `prev_` columns, which are null for newly scored customers and guests."""
    if not scheme.remembered:
        return current
    prev_cols = [f"{column} AS prev_{column}" for column in scheme.remembered]
    joined = current.join(
        previous.selectExpr(*scheme.member, *prev_cols), scheme.member, "left"
    )
    return joined.selectExpr(
        *current.columns, *[f"prev_{c}" for c in scheme.remembered]
    )


def load_or_score_runs(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    days: Sequence[date],
) -> DataFrame:
    """Load the runs for `days` from `settings.snapshot_dir` if all exist; otherwise score them."""
    for series in ("snapshot", "history"):
        if snapshots := _find_complete_snapshots(
            warehouse, scheme, settings, days, series
        ):
            return snapshots.scores(days).filter(scheme.scope)
    return score(warehouse, scheme, settings, days)


def _find_complete_snapshots(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    days: Sequence[date],
    series: str,
) -> Snapshots | None:
    """Return the stored series if it covers all `days`, raising if its scoring rules differ."""
    if settings.snapshot_dir:
        snapshots = Snapshots(
            warehouse.spark, settings.snapshot_dir, scheme, settings, series
        )
        if set(days) <= set(snapshots.days()):
            snapshots.check_rules(days)
            return snapshots
    return None


def get_current_run(
    warehouse: Warehouse, scheme: ScoringScheme, settings: Settings
) -> DataFrame:
    """Return the scores for the run day."""
    return load_or_score_runs(warehouse, scheme, settings, [settings.run_day])


def get_current_snapshot(
    warehouse: Warehouse, scheme: ScoringScheme, settings: Settings
) -> DataFrame:
    """Return the scores for the run day with their `prev_` columns.

    A stored run keeps its published `prev_` values; otherwise they come from one period earlier.
    """
    if snapshots := _find_complete_snapshots(
        warehouse, scheme, settings, [settings.run_day], "snapshot"
    ):
        return (
            snapshots.read([settings.run_day])
            .withColumnsRenamed(SCORING_NAMES)
            .filter(scheme.scope)
        )
    runs = load_or_score_runs(warehouse, scheme, settings, settings.last_two_days)
    previous, current = (filter_by_run_day(runs, day) for day in settings.last_two_days)
    return with_previous_scores(current, previous, scheme)


def get_segment_transitions(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    as_published: bool = False,
) -> DataFrame:
    """Return the last two runs' `old_` and `new_` segment and nmv per known customer and category.

    A run's columns are null if the customer was not scored in it. The old run is one period back
    or, with `as_published`, the one that supplied the stored run's `prev_` columns.
    """
    days = settings.last_two_days
    if as_published and (
        snapshots := _find_complete_snapshots(
            warehouse, scheme, settings, days[1:], "snapshot"
        )
    ):
        days = (snapshots.predecessor(settings.run_day) or days[0], days[1])
    runs = load_or_score_runs(warehouse, scheme, settings, days)
    pivot_cols = [
        expr(f"max(if(date_id = {date_id(day)}, {column}, NULL)) AS {prefix}_{name}")
        for prefix, day in zip(("old", "new"), days)
        for name, column in (("segment", "rfm_category_id"), ("nmv", "nmv"))
    ]
    return runs.filter(KNOWN_CUSTOMER).groupBy(*scheme.member).agg(*pivot_cols)
