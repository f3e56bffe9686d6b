"""File exports for consumers outside Spark.

Each export is written to a new directory named after the run date and write timestamp, and is
complete once Spark writes the `_SUCCESS` marker. Consumers read the last complete directory in
lexicographic order.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from aislerank.functions.dates import date_id
from aislerank.settings import Settings
from aislerank.sinks.folders import resolve_output_folder

# Spark trims fields when it writes CSV, which would merge category keys that differ by a space.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part numbers to five digits, so file names sort in partition order up to this limit.
MAX_ORDERED_FILES = 100_000


def build_export_path(
    spark: SparkSession, output_dir: str | None, name: str, settings: Settings
) -> str:
    """Return a new timestamped directory path for the named export."""
    written_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{resolve_output_folder(spark, output_dir)}/{name}/{date_id(settings.run_day)}-{written_at}"
