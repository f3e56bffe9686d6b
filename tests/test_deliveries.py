"""Tests for the files and tables exported to downstream systems."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aislerank import Settings, jobs
from aislerank.cli import main
from aislerank.sinks.tables import Table
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_matches_sql,
    configured,
    failing_commit,
    rows,
)


def test_high_value_customer_csv_export_preserves_keys(spark, awkward_shop, output):
    high_value_df = jobs.high_value_customers(
        spark, awkward_shop, output_dir=output, list_size=1
    )
    exported = [
        (
            int(file.parent.name.removeprefix("type_id=")),
            row["details_id"],
            int(row["customer_id"]),
        )
        for file in Path(output).glob("high_value_customers/20250701-*/*/*.csv")
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    assert sorted(exported) == sorted(row[:3] for row in high_value_df.collect())
    assert any(key != key.strip() for _, key, _ in exported)
    assert {row.place for row in high_value_df.collect()} == {1}


def test_exports_one_complete_json_record_per_profile(spark, awkward_shop, output):
    profiles_df = jobs.customer_category_profile(spark, awkward_shop, output_dir=output)
    files = Path(output).glob("customer_category_profile/*/*.json")
    exported = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    expected = [row.asDict(recursive=True) for row in profiles_df.collect()]
    assert sorted(exported, key=str) == sorted(expected, key=str)


def test_export_is_globally_sorted_in_filename_order(spark, awkward_shop, output):
    with configured(spark, NO_PARTITION_COALESCING):
        result_df = jobs.rfm_labels_sorted(spark, awkward_shop, output_dir=output)
    assert_matches_sql(result_df, awkward_shop, "rfm_labels_sorted")
    files = sorted(Path(output).glob("rfm_labels_sorted/*/*.parquet"))
    ranks = [
        rank for file in files for rank in pq.read_table(file)["sort_rank"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == sorted(ranks)


@pytest.mark.parametrize(("table", "commits"), [("slices", 3), ("slice_log", 0)])
def test_resumed_export_writes_only_missing_slices(
    spark, awkward_shop, empty_shop, output, table, commits
):
    def export_slices(data_dir, **options):
        return jobs.batch_slices(
            spark, data_dir, Settings(), output, slice_rows=100, **options
        )

    with configured(spark, NO_PARTITION_COALESCING), failing_commit(
        table, after=commits
    ):
        export_slices(awkward_shop)
    export_dir = f"{output}/batch_slices/20250701-by-100"
    committed_files = set(Table(spark, f"{export_dir}/slices").read().inputFiles())

    exported_df = export_slices(empty_shop)
    assert committed_files and committed_files <= set(exported_df.inputFiles())
    assert (committed_files == set(exported_df.inputFiles())) == (table == "slice_log")
    assert all(row.slice_id == row.row_num // 100 for row in exported_df.collect())
    single_slice_df = exported_df.withColumn("slice_id", exported_df.slice_id * 0)
    assert_matches_sql(single_slice_df, awkward_shop, "batch_slices")
    num_rows = exported_df.count()
    slice_ranges = [
        (n, max(100 * n, 1), min(100 * n + 99, num_rows))
        for n in range(num_rows // 100 + 1)
    ]
    log_rows = rows(Table(spark, f"{export_dir}/slice_log").read())
    assert sorted(log_rows) == [
        (n, first, last, last - first + 1) for n, first, last in slice_ranges
    ]
    assert export_slices(empty_shop, rerun=True).isEmpty()


def test_cli_writes_report_with_setting_overrides(spark, awkward_shop, output):
    path_args = ["--source", awkward_shop, "--output", output]
    main(
        [
            "rfm_values_l1",
            *path_args,
            "--run-day",
            "2025-06-01",
            "--set",
            "min_orders=5",
        ]
    )
    stored_rows = Table(spark, f"{output}/rfm_values_l1").read().collect()
    assert min(row.order_count for row in stored_rows) == 5
    assert min(row.last_purchase for row in stored_rows) >= 0
    with pytest.raises(SystemExit):
        main(["rfm_values_l1", *path_args, "--set", "min_order=5"])


def test_cli_writes_readable_model_scores(spark, awkward_shop, output):
    main(["customer_alive_model", "--source", awkward_shop, "--output", output])
    assert (
        Table(spark, f"{output}/alive_scores").read().filter("p_alive > 0").count() > 20
    )
