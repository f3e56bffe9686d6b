"""Batch jobs that maintain persisted tables: scoring, history, ingestion and exports."""

from aislerank.jobs.changes import rfm_values_incremental, sales_change_merge
from aislerank.jobs.deliveries import (
    batch_slices,
    customer_category_profile,
    high_value_customers,
    rfm_labels_sorted,
)
from aislerank.jobs.extracts import sales_extract_load
from aislerank.jobs.history import (
    late_sales_restatement,
    rfm_history_backfill,
    segment_spells,
)
from aislerank.jobs.membership import rfm_snapshot_merge

__all__ = [
    "batch_slices",
    "customer_category_profile",
    "high_value_customers",
    "late_sales_restatement",
    "rfm_history_backfill",
    "rfm_labels_sorted",
    "rfm_snapshot_merge",
    "rfm_values_incremental",
    "sales_change_merge",
    "sales_extract_load",
    "segment_spells",
]
