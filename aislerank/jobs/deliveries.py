"""Exports of scored rows for downstream systems: lists, profiles, sorted files and batch slices."""

from __future__ import annotations

import threading
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    desc,
    desc_nulls_last,
    expr,
    size,
    struct,
)

from aislerank.functions.dates import date_id
from aislerank.functions.labels import LABEL_COLUMNS, VALUE_COLUMNS, is_high_value
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import top_n_per_group, with_positions
from aislerank.operators.staging import stage
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.runs import get_current_run, get_current_snapshot
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import HIERARCHY, LEVEL1
from aislerank.session import run_concurrently, get_shuffle_partitions
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.exports import CSV_OPTIONS, MAX_ORDERED_FILES, build_export_path
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import Table
from aislerank.sources.warehouse import Source, Warehouse

SLICE_AGGREGATES = {"first_row_num": F.min, "last_row_num": F.max, "row_count": count}
SLICE_LOG_SCHEMA = pa.schema(dict.fromkeys(["slice_id", *SLICE_AGGREGATES], pa.int64()))


def high_value_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    list_size: int = 100,
) -> DataFrame:
    """Export the top customers in each category as CSV, partitioned by level.

    Candidates are in the top two labels for both orders and spend, and are ranked by segment, then
    by spend. The `candidates` column holds their count before the `list_size` limit is applied.
    """
    run = get_current_run(Warehouse.open(spark, source), HIERARCHY, settings)
    candidates = run.filter(is_high_value())
    candidate_counts = candidates.groupBy(*CATEGORY_KEY).agg(
        count("*").alias("candidates")
    )
    rank_order = [desc("rfm_category_id"), desc("nmv"), "customer_id"]
    top_customers = stage(
        top_n_per_group(candidates, CATEGORY_KEY, rank_order, list_size)
        .join(candidate_counts, list(CATEGORY_KEY))
        .select(
            *HIERARCHY.member, "place", "candidates", "rfm_category_id", *VALUE_COLUMNS
        )
    )
    path = build_export_path(spark, output_dir, "high_value_customers", settings)
    sorted_customers = top_customers.sortWithinPartitions(*CATEGORY_KEY, "place")
    sorted_customers.write.partitionBy("type_id").csv(path, **CSV_OPTIONS)
    return top_customers


def customer_category_profile(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one JSON record per scored customer, for marketing tools.

    Each record holds the customer's number of scored categories per level, their current and
    previous level-1 segments, and their highest-spend level-1 and leaf categories. `mixed` is true
    if they have more than one distinct level-1 segment.
    """
    snapshot = get_current_snapshot(Warehouse.open(spark, source), HIERARCHY, settings)
    segment = "struct(details_id, rfm_category_id, prev_rfm_category_id)"
    top_category = (
        "min(if(type_id = {}, struct(nmv IS NULL, -nmv, details_id), NULL)).details_id"
    )
    profiles = stage(
        snapshot.filter(KNOWN_CUSTOMER)
        .groupBy("customer_id")
        .agg(
            expr("count_if(type_id = 1) AS level1_count"),
            expr("count_if(type_id = 2) AS level2_count"),
            expr("count_if(type_id = 3) AS leaf_count"),
            expr(
                f"sort_array(collect_list(if(type_id = 1, {segment}, NULL))) AS segments"
            ),
            expr(top_category.format(1)).alias("main_category"),
            expr(top_category.format(3)).alias("main_leaf"),
        )
        .withColumn("mixed", size(array_distinct("segments.rfm_category_id")) > 1)
    )
    path = build_export_path(spark, output_dir, "customer_category_profile", settings)
    profiles.write.json(path, ignoreNullFields=False)
    return profiles


def rfm_labels_sorted(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all level-1 rows sorted by time since last order, order count and spend, descending.

    Reading the Parquet files in name order gives the global sort order. Rows that tie on all three
    values share the `sort_rank` of the first tied row.
    """
    run = get_current_run(Warehouse.open(spark, source), LEVEL1, settings)
    order = [*(desc_nulls_last(column) for column in VALUE_COLUMNS), *LEVEL1.member]
    numbered = with_positions(run, ["date_id"], order).withColumn(
        "tie", struct(*VALUE_COLUMNS)
    )
    ties = (
        numbered.groupBy("tie")
        .agg(F.min("position").alias("shared_rank"), count("*").alias("tied"))
        .filter("tied > 1")
    )
    ranked = lookup_join(numbered, ties, ["tie"], "left").select(
        coalesce("shared_rank", "position").alias("sort_rank"),
        *LEVEL1.member,
        *VALUE_COLUMNS,
        *LABEL_COLUMNS,
    )
    sort_keys = ["sort_rank", *LEVEL1.member]
    partitioned = ranked.repartitionByRange(*sort_keys)
    if get_shuffle_partitions(spark) > MAX_ORDERED_FILES:
        partitioned = ranked.repartitionByRange(MAX_ORDERED_FILES, *sort_keys)
    path = build_export_path(spark, output_dir, "rfm_labels_sorted", settings)
    partitioned.sortWithinPartitions(*sort_keys).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    return spark.read.schema(ranked.schema).parquet(path)


def batch_slices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    slice_rows: int = 4_000_000,
    max_concurrency: int = 32,
    rerun: bool = False,
) -> DataFrame:
    """Number the three-level rows in customer order and export them in slices for a batch loader.

    Each row goes to slice floor(row_num / slice_rows). Row numbers are persisted first, so they are
    stable across restarts. Each slice is a separate partition, committed independently with its
    first and last row number and row count, so a restart writes only the uncommitted slices.
    `slice_log` records these statistics. If `rerun` is set or the scoring rules have changed, the
    day is renumbered and exported again.
    """
    export_name = f"{date_id(settings.run_day)}-by-{slice_rows}"
    folder = f"{resolve_output_folder(spark, output_dir)}/batch_slices/{export_name}"
    numbered_table = Table(spark, f"{folder}/numbered")
    slices = Table(spark, f"{folder}/slices", partition_by="slice_id")
    log = Table(spark, f"{folder}/slice_log")

    if rerun or numbered_table.head().tags.get("rules") != settings.scoring_rules:
        run = get_current_run(Warehouse.open(spark, source), HIERARCHY, settings)
        numbered_table.replace(
            _assign_slices(run, slice_rows), rules=settings.scoring_rules
        )
    numbered = numbered_table.read()
    source_version = numbered_table.head().version
    if slices.head().tags.get("edition") != source_version:
        slices.commit(
            slices.head(),
            numbered.schema,
            {},
            {"edition": source_version, "extents": []},
        )
    commit_lock = threading.Lock()

    def write_slice(slice_id: int) -> None:
        observation = Observation()
        start_row = slice_id * slice_rows
        rows = numbered.filter(
            f"row_num >= {start_row} AND row_num < {start_row + slice_rows}"
        )
        metrics = [
            agg_func("row_num").alias(name)
            for name, agg_func in SLICE_AGGREGATES.items()
        ]
        new_files = slices.write(rows.observe(observation, *metrics))
        with commit_lock:
            head = slices.head()
            slice_stats = [
                *head.tags["extents"],
                {"slice_id": slice_id, **observation.get},
            ]
            all_files = head.pieces | {str(slice_id): []} | new_files
            slices.commit(head, rows.schema, all_files, {"extents": slice_stats})

    def update_log() -> None:
        head = slices.head()
        if log.head().tags.get("of_version") != head.version:
            slice_stats = pa.Table.from_pylist(head.tags["extents"], SLICE_LOG_SCHEMA)
            log.replace(
                spark.createDataFrame(slice_stats).coalesce(1), of_version=head.version
            )

    missing = sorted(
        set(range(numbered.count() // slice_rows + 1)) - set(slices.partitions())
    )
    for start in range(0, len(missing), max_concurrency):
        run_concurrently(
            spark,
            *[
                partial(write_slice, n)
                for n in missing[start : start + max_concurrency]
            ],
        )
        update_log()
    update_log()
    return slices.read()


def _assign_slices(run: DataFrame, slice_rows: int) -> DataFrame:
    members = run.select("date_id", *HIERARCHY.member, "rfm_category_id")
    return with_positions(
        members, ["date_id"], ["customer_id", *CATEGORY_KEY]
    ).selectExpr(
        "position AS row_num",
        f"position div {slice_rows} AS slice_id",
        "group_size AS total_rows",
        *HIERARCHY.member,
        "rfm_category_id",
    )
