"""Level-1 segment history: month-end snapshots, validity intervals and restatements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, last_day, lead, lit, max_by, when

from aislerank.functions.dates import (
    date_id,
    month_end_before,
    month_ends_before,
    month_index,
    to_date_id,
    date_id_to_date,
)
from aislerank.functions.labels import VALUE_COLUMNS
from aislerank.operators.differences import diff_by_key
from aislerank.plans.runs import PUBLISHED_NAMES, Snapshots, load_or_score_runs
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import LEVEL1, score
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.keyed import KeyedTable
from aislerank.sinks.tables import publish_daily_partition
from aislerank.sources.warehouse import Source, Warehouse


def rfm_history_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: int = 12,
    months_per_scan: int = 12,
) -> DataFrame:
    """Backfill and return the level-1 snapshots for the last `months` month ends.

    Each snapshot is scored as of its date, with its own window and thresholds, ignoring later
    sales. Existing snapshots are skipped and progress is committed after every scan, so the job can
    be stopped, resumed, and extended in either direction. An existing snapshot is recomputed when
    the preceding month end is added. Snapshots scored with different rules are rejected.
    """
    warehouse = Warehouse.open(spark, source)
    history = Snapshots(
        spark, resolve_output_folder(spark, output_dir), LEVEL1, settings, "history"
    )
    target_days = month_ends_before(settings.run_day, months)
    stored_days = set(history.days())
    history.check_rules(sorted(stored_days.intersection(target_days)))
    pending = [
        day
        for day in sorted(stored_days.union(target_days))
        if day not in stored_days
        or (month_end_before(day) in target_days and not history.predecessor(day))
    ]
    for start in range(0, len(pending), months_per_scan):
        write_month_ends(
            warehouse, history, settings, pending[start : start + months_per_scan]
        )
    return history.read(target_days)


def write_month_ends(
    warehouse: Warehouse, history: Snapshots, settings: Settings, days: Sequence[date]
) -> None:
    """Score the given month ends and write or overwrite only their snapshots.

    The previous segment comes from the immediately preceding month end, or is null if absent.
    """
    runs = score(warehouse, LEVEL1, settings, days)
    stored_predecessors = ({month_end_before(day) for day in days} - set(days)) & set(
        history.days()
    )
    if stored_predecessors:
        runs = runs.unionByName(history.scores(sorted(stored_predecessors)))
    window = Window.partitionBy(*LEVEL1.member).orderBy(month_index("date_id"))
    prev_segment = F.max("rfm_category_id").over(window.rangeBetween(-1, -1))
    day_ids = [date_id(day) for day in days]
    rows = (
        runs.withColumn(
            "prev_rfm_category_id", when(expr(KNOWN_CUSTOMER), prev_segment)
        )
        .filter(col("date_id").isin(day_ids))
        .withColumnsRenamed(PUBLISHED_NAMES)
    )
    scored_days = stored_predecessors.union(days)
    prev_days = {day: month_end_before(day) for day in days}
    predecessors = {
        day: prev if prev in scored_days else None for day, prev in prev_days.items()
    }
    history.commit(rows.schema, history.table.write(rows), predecessors)


def segment_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: int = 12,
) -> DataFrame:
    """Keep one row for each unbroken stay of a customer in a level-1 segment.

    A stay lasts from the month end `valid_from` until `valid_to`, the first month end at which the
    customer had another segment (`next_segment`) or none; `valid_to` is null while it goes on.
    Of the last `months` month ends, only those that the stored table has not seen are applied.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/segment_spells"
    table = KeyedTable(spark, path, [*LEVEL1.member, "valid_from"])
    watermark = table.head().tags.get("through_date_id", 0)
    days = [
        day
        for day in month_ends_before(settings.run_day, months)
        if date_id(day) > watermark
    ]
    if days:
        if watermark and date_id(month_end_before(days[0])) != watermark:
            raise ValueError(
                f"the stored spells end at {watermark}; raise `months` to reach back"
            )
        runs = load_or_score_runs(Warehouse.open(spark, source), LEVEL1, settings, days)
        intervals = runs.filter(KNOWN_CUSTOMER).selectExpr(
            *LEVEL1.member,
            "rfm_category_id",
            "date_id AS valid_from",
            "date_id",
            "1 AS runs",
        )
        if watermark:
            active = (
                table.read()
                .filter("valid_to IS NULL")
                .withColumn("date_id", lit(watermark))
            )
            intervals = intervals.unionByName(active.select(*intervals.columns))
        new_watermark = date_id(days[-1])
        table.merge(
            _merge_adjacent_intervals(intervals, new_watermark),
            through_date_id=new_watermark,
        )
    return table.read()


def _merge_adjacent_intervals(intervals: DataFrame, through_date_id: int) -> DataFrame:
    """Merge consecutive [`valid_from`, `date_id`] intervals that have the same segment."""
    window = Window.partitionBy(*LEVEL1.member).orderBy("valid_from")
    next_segment = when(
        lead("valid_from").over(window) == col("ends"),
        lead("rfm_category_id").over(window),
    )
    change_flag = expr("int(NOT next_segment <=> rfm_category_id)")
    return (
        intervals.withColumn(
            "ends", to_date_id(last_day(date_add(date_id_to_date("date_id"), 1)))
        )
        .withColumn("next_segment", next_segment)
        .withColumn("spell", F.sum(change_flag).over(window) - change_flag)
        .groupBy(*LEVEL1.member, "spell", "rfm_category_id")
        .agg(
            F.min("valid_from").alias("valid_from"),
            when(F.max("date_id") < through_date_id, F.max("ends")).alias("valid_to"),
            F.sum("runs").cast("int").alias("runs"),
            max_by("next_segment", "date_id").alias("next_segment"),
        )
        .select(
            *LEVEL1.member,
            "valid_from",
            "valid_to",
            "rfm_category_id",
            "runs",
            "next_segment",
        )
    )


def late_sales_restatement(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore the previous run day with late-arriving sales and return the corrections.

    The baseline is always recomputed from the rows loaded by the end of that day, regardless of any
    stored snapshot. Corrections are written first, then that day's level-1 snapshot is replaced.
    `cause` is 'presence' if the customer was wrongly included or excluded, 'values' if their own
    metrics changed, and 'cuts' if only the thresholds changed. A later stored run keeps its
    previous-segment values until it is rerun.
    """
    warehouse = Warehouse.open(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    day = settings.previous_day
    on_time = warehouse.sales.filter(
        f"loaded_at < TIMESTAMP_NTZ '{day + timedelta(days=1)}'"
    )
    baseline, restated = run_concurrently(
        spark,
        lambda: score(
            warehouse.with_table("sales_order_item", on_time), LEVEL1, settings, [day]
        ),
        lambda: score(warehouse, LEVEL1, settings, [day]),
    )
    diff_columns = [*LEVEL1.member, *VALUE_COLUMNS, "rfm_category_id"]
    old, new = (
        run.filter(KNOWN_CUSTOMER).select(*diff_columns) for run in (baseline, restated)
    )
    same_values = " AND ".join(
        f"old.{column} <=> new.{column}" for column in VALUE_COLUMNS
    )
    corrections = diff_by_key(old, new, LEVEL1.member).selectExpr(
        *LEVEL1.member,
        f"if(action <> 'update', 'presence', if({same_values}, 'cuts', 'values')) AS cause",
        "old.rfm_category_id AS known_segment",
        "new.rfm_category_id AS restated_segment",
        "old.nmv AS known_nmv",
        "new.nmv AS restated_nmv",
    )
    published = publish_daily_partition(
        corrections, f"{folder}/restatements", date_id(day)
    )
    Snapshots(spark, folder, LEVEL1, settings).publish(restated, day)
    return published
