import random

import pytest
from pyspark.sql.functions import expr

from aislerank.operators.lookup import Lookup
from aislerank.sinks.keyed import KeyedTable
from aislerank.sinks.tables import Table
from tests.support import (
    NO_BROADCASTS,
    configured,
    create_df,
    rows,
    count_scanned_rows,
    watched_shuffles,
)


def days(spark, *records):
    return create_df(spark, records, "day int, name string")


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        expr("if(id = 99, raise_error('disk full'), id) AS id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_reads_are_snapshot_isolated_and_unreferenced_folders_are_reported(
    spark, output
):
    table = Table(spark, output)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)
    (unused_folder,) = table.unused_folders()
    assert unused_folder in snapshot_df.inputFiles()[0]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, output):
    table = Table(spark, output, partition_by="day")
    table.replace(days(spark, (1, "a"), (2, "b"), (3, "c")))
    original_files = table.read([1]).inputFiles()
    table.replace_partitions(days(spark, (2, "B")), [2, 3])
    assert rows(table.read()) == [(1, "a"), (2, "B")]
    assert table.read([1]).inputFiles() == original_files
    assert table.partitions() == [1, 2, 3]
    assert table.read([3]).columns == ["day", "name"]


def test_write_respects_rows_per_file_limit(spark, output):
    table = Table(spark, output, rows_per_file=4)
    table.replace(spark.range(18, numPartitions=1))
    assert len(table.read().inputFiles()) == 5


def test_concurrent_commit_from_stale_version_fails(spark, output):
    table = Table(spark, output)
    stale_head = table.head()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(stale_head, spark.range(2).schema, table.write(spark.range(2)), {})
    assert table.read().count() == 1


def test_reading_before_the_first_commit_fails(spark, output):
    table = Table(spark, output)
    table.write(spark.range(1))
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("size", [0, 200])
def test_merge_upserts_and_deletes_by_key_without_rewriting_large_base_layer(
    spark, output, size
):
    rng = random.Random(4)
    table = KeyedTable(spark, output, ["day"], max_layers=4)
    expected = {key: ["old"] for key in range(size)}
    table.merge(days(spark, *[(key, "old") for key in expected]))
    base_layer = table.head().pieces["0"]
    keys = [None, 1, 2, 3, 4, 5]
    for step in range(7):
        deleted_keys = rng.sample(keys, 2)
        new_names = [f"{step}a", f"{step}b"]
        upserts = {key: new_names[: rng.choice([1, 2])] for key in rng.sample(keys, 2)}
        expected = {
            key: names for key, names in expected.items() if key not in deleted_keys
        } | upserts
        table.merge(
            days(
                spark,
                *[(key, name) for key, names in upserts.items() for name in names],
            ),
            removed=days(spark, *[(key, "") for key in deleted_keys]),
            step=step,
        )
        assert sorted(rows(table.read()), key=repr) == sorted(
            ((key, name) for key, names in expected.items() for name in names), key=repr
        )
        assert table.head().tags == {"step": step, "keys": ["day"]}
        assert len(table.head().pieces) < 4
    assert (table.head().pieces["0"] == base_layer) is (size > 0)


def test_selective_key_lookup_scans_small_fraction_of_table(spark, output):
    table = KeyedTable(spark, output, ["day"])
    with configured(spark, {"parquet.block.size": "32768"}):
        table.replace(
            spark.range(400_000).selectExpr("int(id div 8) AS day", "'old' AS name")
        )
    table.merge(days(spark, (7, "new"), (8, "new")))
    matched_df = table.rows_for(days(spark, (7, ""), (40_000, ""), (None, "")))
    assert rows(matched_df.distinct()) == [(40_000, "old"), (7, "new")]
    assert count_scanned_rows(matched_df) < 40_000


def test_non_broadcast_lookup_prefilters_table_before_shuffle(spark, output):
    table = KeyedTable(spark, output, ["day"])
    table.replace(
        spark.range(50_000).selectExpr("int(nullif(id, 1)) AS day", "'old' AS name")
    )
    keys = [None, *range(0, 50_000, 10)]
    lookup_keys_df = days(spark, *[(key, "") for key in [*keys, -1]])
    with configured(spark, NO_BROADCASTS), watched_shuffles() as shuffles:
        matched_rows = rows(table.rows_for(lookup_keys_df))
    assert len(matched_rows) == len(keys) and set(matched_rows) == {
        (key, "old") for key in keys
    }
    assert len(shuffles) == 1
    assert 4999 < Lookup(lookup_keys_df, ["day"]).screen(table.read()).count() < 5100


def test_compaction_merges_small_folders_and_skips_large_ones(spark, output):
    table = Table(spark, output, partition_by="day")
    table.append(days(spark, *[(1, f"row {n}") for n in range(2000)], (2, "other")))
    (large_folder,) = table.head().pieces["1"]
    for step in range(6):
        table.append(days(spark, (1, f"step {step}")))
        table.compact(max_folders=3)
        assert len(table.head().pieces["1"]) <= 3
    assert large_folder in table.head().pieces["1"]
    assert table.read().count() == table.read().distinct().count() == 2007
