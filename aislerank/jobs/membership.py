"""Segment membership table with a change data feed for incremental consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislerank.operators.differences import diff_by_key
from aislerank.plans.runs import filter_by_run_day, load_or_score_runs
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import HIERARCHY
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.keyed import KeyedTable
from aislerank.sinks.tables import Table
from aislerank.sources.warehouse import Source, Warehouse


class Membership:
    """The three-level segment membership of every known customer, and its change feed.

    The feed is partitioned by `from_version`, the table version that the changes apply to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/segment_membership", HIERARCHY.member)
        self.feed = Table(
            spark, f"{folder}/segment_changes", partition_by="from_version"
        )

    def start_from(self, run: DataFrame) -> None:
        self.table.replace(_select_members(run))

    def advance_to(self, run: DataFrame) -> DataFrame:
        """Diff the table against a scored run, then publish, apply and return the changes.

        The feed is committed first: if the merge then fails, a retry starts from the same version
        and overwrites that feed partition instead of duplicating it.
        """
        version = self.table.head().version
        changes = diff_by_key(
            self.table.read(), _select_members(run), self.table.keys
        ).select(
            *self.table.keys,
            "action",
            col("old.rfm_category_id").alias("old_segment"),
            col("new.rfm_category_id").alias("new_segment"),
            lit(version).alias("from_version"),
        )
        self.feed.replace_partitions(changes, [version])
        published = self.feed.read([version]).drop("from_version")
        upserts = published.filter("action <> 'delete'")
        self.table.merge(
            upserts.selectExpr(*self.table.keys, "new_segment AS rfm_category_id"),
            removed=published.filter("action = 'delete'"),
        )
        return published


def _select_members(run: DataFrame) -> DataFrame:
    return run.filter(KNOWN_CUSTOMER).select(*HIERARCHY.member, "rfm_category_id")


def rfm_snapshot_merge(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the membership table to the run day and return the inserts, updates and deletes.

    Metric changes within the same segment do not count as updates. On first use, the table is
    initialized from the previous run.
    """
    membership = Membership(spark, resolve_output_folder(spark, output_dir))
    is_initial_load = not membership.table.exists()
    days = settings.last_two_days if is_initial_load else [settings.run_day]
    runs = load_or_score_runs(Warehouse.open(spark, source), HIERARCHY, settings, days)
    if is_initial_load:
        membership.start_from(filter_by_run_day(runs, settings.previous_day))
    return membership.advance_to(filter_by_run_day(runs, settings.run_day))
