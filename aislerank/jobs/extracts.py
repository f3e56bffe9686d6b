"""Ingestion of delimited point-of-sale extracts.

Line format: `order_item_id|customer_id|order_id|item_id|cart_finalize_date_id|nmv|order_status`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, size, split, when

from aislerank.functions.dates import is_valid_date_id
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import with_positions
from aislerank.operators.staging import stage
from aislerank.session import run_concurrently
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import Table
from aislerank.sources.schemas import ORDER_LINE_SCHEMA
from aislerank.sources.warehouse import Source, Warehouse

DATE_FIELD = "cart_finalize_date_id"
WELL_FORMED = "verdict IN ('loaded', 'superseded')"
BLANK_OR_HEADER = r"\A *+(\z|order_item_id *+(\||\z))"

# Validation regex for each field. Spark's casts alone would also accept "+1" or "1e3".
FIELD_PATTERNS = dict.fromkeys(ORDER_LINE_SCHEMA, "-?[0-9]+") | {
    DATE_FIELD: "[0-9]{8}",
    "nmv": "-?0*[0-9]{1,14}([.][0-9]{1,4})?",
}


def sales_extract_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    text_dir: str | None = None,
) -> DataFrame:
    """Load extract lines into a typed table partitioned by sale date; quarantine malformed lines.

    Reads the `sales_extract_line` table, or the files in `text_dir` if given. Do not mix the two
    sources in one output folder. Returns every data line with its `verdict`. Malformed lines never
    fail the job, and the load is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    if text_dir:
        lines = ingest_files(text_dir, Table(spark, f"{folder}/extract_lines"))
    else:
        lines = Warehouse.open(spark, source).table("sales_extract_line")
    sales = Table(spark, f"{folder}/extract_sales", partition_by=DATE_FIELD)
    quarantine = Table(spark, f"{folder}/extract_quarantine")

    parsed = stage(parse_lines(lines))
    existing = (
        sales.read() if sales.exists() else _select_typed_columns(parsed).limit(0)
    )
    classified = _mark_superseded(parsed, existing)
    run_concurrently(
        spark,
        lambda: _upsert_sales(
            sales,
            existing,
            _select_typed_columns(classified.filter("verdict = 'loaded'")),
        ),
        lambda: _write_quarantine(quarantine, parsed.filter(f"NOT {WELL_FORMED}")),
    )
    return classified.select("line_id", "file_name", "verdict", *ORDER_LINE_SCHEMA)


def ingest_files(text_dir: str, raw_table: Table) -> DataFrame:
    """Ingest new files and return the lines of all files in `text_dir`, numbered in arrival order.

    A file's lines are appended to `raw_table` the first time its name is seen, so `line_id` is
    stable across loads. Files are ordered by modification time, then by name.
    """
    text = raw_table.spark.read.text(text_dir)
    current_files = text.select(col("_metadata.file_name")).distinct()
    lines = text.selectExpr(
        "_metadata.file_modification_time",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line_in_block",
        "value AS raw_text",
    )
    existing_count = 0
    if raw_table.exists():
        existing = raw_table.read()
        lines = lookup_join(
            lines, existing.select("file_name").distinct(), ["file_name"], "left_anti"
        )
        existing_count = existing.count()
    sort_keys = [
        "file_modification_time",
        "file_name",
        "file_block_start",
        "line_in_block",
    ]
    numbered = with_positions(
        lines.withColumn("base", lit(existing_count)), ["base"], sort_keys
    )
    raw_table.append(
        numbered.selectExpr("base + position AS line_id", "file_name", "raw_text")
    )
    return lookup_join(raw_table.read(), current_files, ["file_name"], "left_semi")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, skipping blank lines and headers.

    `verdict` is the first validation error, or 'loaded'. `raw_text` is populated only for invalid
    lines, and the typed fields only for valid lines.
    """
    raw_columns, typed_columns = {}, {}
    for index, (name, data_type) in enumerate(ORDER_LINE_SCHEMA.items()):
        raw_columns[f"{name}_text"] = expr(f"nullif(trim(get(fields, {index})), '')")
        matches_pattern = col(f"{name}_text").rlike(rf"\A{FIELD_PATTERNS[name]}\z")
        typed_columns[name] = when(
            matches_pattern, expr(f"try_cast({name}_text AS {data_type})")
        )
    has_invalid_number = " OR ".join(
        f"{name}_text IS NOT NULL AND {name} IS NULL"
        for name in ORDER_LINE_SCHEMA
        if name != DATE_FIELD
    )
    verdict = (
        when(size("fields") != len(ORDER_LINE_SCHEMA), "field_count")
        .when(expr(has_invalid_number), "bad_number")
        .when(isnull("order_item_id"), "missing_id")
        .when(~is_valid_date_id(DATE_FIELD), "bad_date")
        .otherwise("loaded")
    )
    return (
        lines.filter(~col("raw_text").rlike(BLANK_OR_HEADER))
        .withColumn("fields", split("raw_text", r"\|", len(ORDER_LINE_SCHEMA) + 1))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("verdict", verdict)
        .selectExpr(
            "line_id",
            "file_name",
            "verdict",
            f"if({WELL_FORMED}, NULL, raw_text) AS raw_text",
            *[
                f"if({WELL_FORMED}, {name}, NULL) AS {name}"
                for name in ORDER_LINE_SCHEMA
            ],
        )
    )


def _select_typed_columns(lines: DataFrame) -> DataFrame:
    return lines.select(*ORDER_LINE_SCHEMA, "line_id", "file_name")


def _mark_superseded(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark a valid order line 'superseded' if `parsed` or `existing` has a later valid version.

    The join key is the unique `line_id`, so a heavily duplicated order line causes no skew.
    """
    versions = _select_typed_columns(parsed.filter(WELL_FORMED)).unionByName(existing)
    latest = versions.groupBy("order_item_id").agg(F.max("line_id").alias("line_id"))
    marked = parsed.join(
        latest.selectExpr("line_id", "true AS wins"), "line_id", "left"
    )
    verdict = expr("if(verdict = 'loaded' AND wins IS NULL, 'superseded', verdict)")
    return marked.withColumn("verdict", verdict).drop("wins")


def _upsert_sales(sales: Table, existing: DataFrame, incoming: DataFrame) -> None:
    """Upsert order lines, rewriting only the date partitions that contain superseded versions."""
    if not sales.exists():
        sales.replace(incoming.hint("rebalance", DATE_FIELD))
        return
    new = stage(incoming.join(existing, "line_id", "left_anti"))
    superseded = existing.join(new, "order_item_id", "left_semi")
    # Safe to collect: at most one row per table partition.
    dates = [row[0] for row in superseded.select(DATE_FIELD).distinct().collect()]
    unchanged = sales.read(dates).join(new, "order_item_id", "left_anti")
    sales.replace_partitions(
        unchanged.unionByName(new).hint("rebalance", DATE_FIELD), dates
    )


def _write_quarantine(quarantine: Table, rejected: DataFrame) -> None:
    rows = rejected.selectExpr("line_id", "file_name", "raw_text", "verdict AS reason")
    if quarantine.exists():
        rows = rows.join(quarantine.read(), "line_id", "left_anti")
    quarantine.append(rows)
