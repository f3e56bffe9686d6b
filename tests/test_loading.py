"""Tests for incremental, out-of-order and repeated loads of extract files and change logs."""

import os

from aislerank import Settings, Warehouse, jobs, read_table
from aislerank.sinks.tables import Table
from tests.shops import (
    HEADER,
    date_id_days_ago,
    make_change_record,
    make_product,
    make_sale,
    write_shop_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    failing_commit,
    rows,
    run_sql,
)


def with_filtered_changes(spark, shop, condition):
    warehouse = Warehouse.open(spark, shop)
    changes_df = warehouse.table("order_item_change").filter(condition)
    return warehouse.with_table("order_item_change", changes_df)


def test_late_arriving_changes_do_not_overwrite_newer_updates_or_deletes(
    spark, awkward_shop, output
):
    jobs.sales_change_merge(
        spark, with_filtered_changes(spark, awkward_shop, "change_id >= 200"), output
    )
    for condition in ("change_id < 200", "true"):
        source = with_filtered_changes(spark, awkward_shop, condition)
        merged_df = jobs.sales_change_merge(spark, source, output)
        assert_matches_sql(merged_df, awkward_shop, "sales_change_merge")


def test_incremental_values_match_full_recomputation(spark, awkward_shop, output):
    def apply_changes(condition):
        source = with_filtered_changes(spark, awkward_shop, condition)
        return jobs.rfm_values_incremental(spark, source, Settings(), output)

    changed_count = apply_changes("change_id >= 390").count()
    values_table = Table(spark, f"{output}/incremental_values/customer_values")
    assert (
        0
        < changed_count
        == values_table.read([1]).count()
        < values_table.read([0]).count() / 10
    )

    with failing_commit("order_lines"):
        apply_changes("change_id < 390")
    apply_changes("true")
    expected_sql = """
        WITH lines AS (${sales_change_merge})
        SELECT details_id, customer_id, max(cart_finalize_date_id), count(DISTINCT order_id),
               sum(nmv)
        FROM (${dated_lines}) JOIN (${item_categories}) USING (item_id)
        WHERE type_id = 1 AND order_status = 4 AND day >= '2023-06-12' AND customer_id IS NOT NULL
        GROUP BY ALL"""
    stored_df = read_table(spark, values_table.path)
    assert_same_rows(
        stored_df.collect(), run_sql(awkward_shop, expected_sql).to_pylist()
    )


def test_partially_applied_change_is_completed_before_newer_change(
    spark, tmp_path, output
):
    customer_changes = [
        make_change_record(1, "U", make_sale(1, 2, 5)),
        make_change_record(2, "U", make_sale(1, 3, 5)),
    ]
    shop = write_shop_tables(
        tmp_path / "shop",
        sales_order_item=[make_sale(1, 1, 5)],
        dim_product=[make_product(1)],
        order_item_change=customer_changes,
    )
    first_change_source = with_filtered_changes(spark, shop, "change_id = 1")
    with failing_commit("order_lines", after=1):
        jobs.rfm_values_incremental(spark, first_change_source, Settings(), output)
    jobs.rfm_values_incremental(spark, shop, Settings(), output)
    stored_df = read_table(spark, f"{output}/incremental_values/customer_values")
    assert rows(stored_df) == [("food", 3, date_id_days_ago(5), 1, 10)]


def test_item_category_change_updates_buyers_with_unchanged_sales(
    spark, tmp_path, output
):
    sales = [make_sale(1, 1, 5), make_sale(2, 2, 5), make_sale(3, 3, 5, item=2)]
    for category, changes in [
        ("food", []),
        ("toys", [make_change_record(1, "U", make_sale(1, 1, 4))]),
    ]:
        shop = write_shop_tables(
            tmp_path / category,
            sales_order_item=sales,
            dim_product=[make_product(1, category), make_product(2)],
            order_item_change=changes,
        )
        jobs.rfm_values_incremental(spark, shop, Settings(), output)
    stored_df = read_table(spark, f"{output}/incremental_values/customer_values")
    last_purchases = [
        ("food", 3, date_id_days_ago(5)),
        ("toys", 1, date_id_days_ago(4)),
        ("toys", 2, date_id_days_ago(5)),
    ]
    assert rows(stored_df) == [(*purchase, 1, 10) for purchase in last_purchases]


def test_extract_load_is_idempotent(spark, awkward_shop, output):
    for _ in range(2):
        verdicts_df = jobs.sales_extract_load(spark, awkward_shop, output)
        assert_matches_sql(verdicts_df, awkward_shop, "sales_extract_load")
        sales_df = Table(spark, f"{output}/extract_sales").read()
        assert rows(sales_df) == rows(
            verdicts_df.filter("verdict = 'loaded'").select(sales_df.columns)
        )
        quarantine_df = read_table(spark, f"{output}/extract_quarantine")
        rejected_df = verdicts_df.filter("verdict NOT IN ('loaded', 'superseded')")
        assert rows(quarantine_df.drop("raw_text")) == rows(
            rejected_df.select(verdicts_df.columns[:3])
        )


def test_later_extract_files_supersede_earlier_records(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_extract(name, received_at, *lines):
        """Write an extract file, padding its lines to test that order is preserved across splits."""
        (inbox / name).write_text(
            "\n".join(line.ljust(1500) for line in [HEADER, *lines])
        )
        os.utime(inbox / name, (received_at, received_at))

    def load_extracts():
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
            verdicts_df = jobs.sales_extract_load(spark, "unused", output, str(inbox))
            return [row.verdict for row in verdicts_df.orderBy("line_id").collect()]

    # Synthetic point-of-sale records; the last line of the first file is intentionally malformed.
    versions = ["1|7|7|7|20250628|5|1", "1|7|7|7|20250628|5|2"]
    write_extract("b.txt", 1000, *versions, "", "2|7|7|7|20250629|5|4", "3|x")
    write_extract("a.txt", 2000, "1|7|7|7|20250628|5|3")
    assert load_extracts() == [
        "superseded",
        "superseded",
        "loaded",
        "field_count",
        "loaded",
    ]
    sales_table = Table(spark, f"{output}/extract_sales")
    unaffected_files = sales_table.read([20250629]).inputFiles()

    write_extract("c.txt", 3000, "1|7|7|7|20250630|5|4")
    for _ in range(2):
        assert load_extracts()[-2:] == ["superseded", "loaded"]
        stored_df = sales_table.read().select(
            "order_item_id", "cart_finalize_date_id", "file_name"
        )
        assert rows(stored_df) == [(1, 20250630, "c.txt"), (2, 20250629, "b.txt")]
    assert sales_table.read([20250629]).inputFiles() == unaffected_files
    quarantine_df = read_table(spark, f"{output}/extract_quarantine")
    assert rows(quarantine_df) == [(6, "b.txt", "3|x".ljust(1500), "field_count")]
