"""Refresh the published segments from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from aislerank.functions.dates import date_id, date_id_to_date
from aislerank.jobs.changes import CustomerValues
from aislerank.operators.staging import stage
from aislerank.plans.runs import PUBLISHED_NAMES
from aislerank.plans.scoring import LEVEL1, build_scorable_condition, score_values
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import Table
from aislerank.sources.warehouse import Warehouse
from aislerank.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamConfig,
    read_table_stream,
    run_stream,
)


def stream_segment_refresh(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Republish the run day's level-1 segments after every batch of returns and corrections.

    RFM values are recomputed only for customers affected by the batch. Their changes can shift the
    score cutoffs and therefore any customer's label, so all cutoffs and labels are recomputed from
    the stored values and published in full. Every step is idempotent, so replaying a batch is safe.
    """
    warehouse = Warehouse.open(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/live_segments"
    segments = Table(spark, f"{folder}/segments", rows_per_file=settings.rows_per_file)
    rfm_values = CustomerValues(folder, LEVEL1.placement(warehouse.products), settings)
    rfm_values.load_once(warehouse.sales)
    run_day_columns = {
        "date_id": lit(date_id(settings.run_day)),
        "last_purchase": datediff(
            lit(settings.run_day), date_id_to_date("last_date_id")
        ),
    }

    def get_input_signature() -> list:
        return [
            str(settings.run_day),
            settings.scoring_rules,
            rfm_values.table.head().version,
        ]

    def publish_segments() -> None:
        scorable = stage(
            rfm_values.table.read()
            .withColumns(run_day_columns)
            .filter(build_scorable_condition(settings))
        )
        scores = score_values(warehouse, scorable, LEVEL1, settings)
        segments.replace(
            scores.withColumnsRenamed(PUBLISHED_NAMES), basis=get_input_signature()
        )

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        rfm_values.apply(changes)
        publish_segments()

    stream = read_table_stream(spark, source, "order_item_change", pace)
    run_stream(stream, folder, pace, [], lambda changes: changes, process_batch)
    if segments.head().tags.get("basis") != get_input_signature():
        publish_segments()
    return segments.read()
