import math
import random
import time
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, expr, repeat, spark_partition_id, xxhash64

from aislerank.operators import cooccurrence
from aislerank.operators.cooccurrence import count_cooccurrences
from aislerank.operators.differences import diff_by_key
from aislerank.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from aislerank.operators.ordering import top_n_per_group, with_positions
from aislerank.operators.quantiles import Quantiles, exact_quantiles, sketched_quantiles
from aislerank.operators.skew import compute_key_skew
from aislerank.operators.staging import scratch_scope, stage
from aislerank.session import run_concurrently
from aislerank.sinks.folders import get_shared_root
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCASTS,
    configured,
    create_df,
    get_query_plan,
    rows,
)

FRACTIONS = (0.02, 0.07, 0.5, 0.87, 1)
QUANTILE_SPECS = [
    Quantiles("count", "orders", FRACTIONS),
    Quantiles("spend", "nmv", FRACTIONS),
]


@pytest.fixture(scope="module")
def groups():
    """Return amounts by group: wide-ranging, tied, in one bucket, beyond double precision, or null."""
    rng = random.Random(1)
    unit = Decimal("0.0001")
    magnitudes = [int(rng.lognormvariate(12, 3)) * unit for _ in range(6000)]
    return {
        "wide": [magnitude * rng.choice([1, 1, -1]) for magnitude in magnitudes],
        "tied": [Decimal(rng.choice([0, 5, 5, 5, 6])) for _ in range(3000)],
        "packed": [10**6 + rng.randrange(10**5) * unit for _ in range(3000)]
        + [Decimal(1030000)],
        "huge": [10**20 + step * unit for step in range(100)],
        "gaps": [None, Decimal(10), Decimal(20)],
        "single": [Decimal(-1)],
        "blank": [None, None],
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    records = [
        (name, n % 100, v)
        for name, values in groups.items()
        for n, v in enumerate(values)
    ]
    return stage(
        create_df(spark, records, "name string, orders int, nmv decimal(38,4)")
    )


def nearest_rank_quantile(values, fraction, rank_offset=0):
    ordered = sorted(value for value in values if value is not None)
    rank = math.ceil(Fraction(str(fraction)) * len(ordered)) + rank_offset
    return ordered[min(max(rank, 1), len(ordered)) - 1] if ordered else None


@pytest.mark.parametrize("max_sorted_rows", [100_000, 20, 0])
def test_exact_quantiles_match_full_sort_for_any_sort_limit(
    grouped, groups, max_sorted_rows
):
    quantiles_df = exact_quantiles(grouped, ["name"], QUANTILE_SPECS, max_sorted_rows)
    assert {dtype for _, dtype in quantiles_df.dtypes[1:6]} == {"int"}
    assert {name: cuts for name, *cuts in quantiles_df.collect()} == {
        name: [
            nearest_rank_quantile([n % 100 for n in range(len(values))], p)
            for p in FRACTIONS
        ]
        + [nearest_rank_quantile(values, p) for p in FRACTIONS]
        for name, values in groups.items()
    }


@pytest.mark.parametrize("scope", ["true", "name <> 'huge'"])
def test_sketched_quantiles_are_input_values_within_rank_error(grouped, groups, scope):
    quantiles_df = sketched_quantiles(
        grouped.filter(scope), ["name"], QUANTILE_SPECS[1:], 0.01
    )
    for name, *cuts in quantiles_df.collect():
        values = groups[name]
        rank_error = math.ceil(len(values) / 100)
        for fraction, cut in zip(FRACTIONS, cuts):
            assert cut in values
            if name != "blank":
                assert cut >= nearest_rank_quantile(values, fraction, -rank_error)
                assert cut <= nearest_rank_quantile(values, fraction, rank_error)


def test_sketches_merged_across_partitions_stay_within_rank_error(spark):
    size = 1_000_003
    permuted_df = spark.range(size, numPartitions=40).selectExpr(
        "'all' AS name", f"id * 7919 % {size} + 1 AS orders", "id + 1 AS nmv"
    )
    ((_, *cuts),) = sketched_quantiles(
        permuted_df, ["name"], QUANTILE_SPECS, 0.001
    ).collect()
    assert cuts == pytest.approx(
        [fraction * size for fraction in FRACTIONS * 2], abs=size / 1000
    )


def test_positions_and_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(2)
    records = [(rng.choice("aaaaaabc"), n, rng.randrange(-5, 20)) for n in range(4000)]
    df = create_df(spark, records, "name string, id int, amount bigint")
    with configured(spark, NO_PARTITION_COALESCING):
        actual = rows(
            with_positions(df, ["name"], [desc("amount"), "id"], summing="amount")
        )

    expected = []
    for name in "abc":
        group = sorted(
            (r for r in records if r[0] == name), key=lambda r: (-r[2], r[1])
        )
        totals = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*r, n + 1, len(group), totals[n], totals[-1]) for n, r in enumerate(group)
        ]
    assert sorted(actual) == sorted(expected)


def test_top_n_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", expr("id % 2")), ["odd"], [desc("id")], 2
    )
    assert "Partial" in get_query_plan(top_df).split("Exchange")[1]
    assert rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_top_n_avoids_window_for_large_n(spark):
    top_df = top_n_per_group(
        spark.range(5000).withColumn("odd", expr("id % 2")), ["odd"], ["id"], 2000
    )
    assert "Window" not in get_query_plan(top_df)
    assert sorted(rows(top_df)) == [(n, n % 2, n // 2 + 1) for n in range(4000)]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE 8 + id % 500 END AS key"
    return spark.range(40_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(600).selectExpr("id div 2 AS key", "string(id) AS name")


def test_compute_key_skew_finds_hot_keys_and_their_shares(skewed):
    skew_stats = compute_key_skew(skewed, ["key"])
    assert skew_stats.rows == 40_000
    assert rows(skew_stats.hot) == [(7, 8), (None, 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, names, how):
    expected = rows(skewed.join(names, "key", how))
    with configured(spark, NO_BROADCASTS):
        assert rows(Lookup(names, ["key"]).join(skewed, how)) == expected


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, names):
    shuffle_conf = NO_PARTITION_COALESCING | {"spark.sql.shuffle.partitions": "16"}
    with configured(spark, NO_BROADCASTS | shuffle_conf):
        joined_df = Lookup(names, ["key"]).join(skewed, "left")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id(), "name").collect()
        )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 5


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, names):
    with configured(spark, {BROADCAST_BYTES_SETTING: "100000"}):
        assert Lookup(names, ["key"]).is_broadcast
        assert not Lookup(
            names.withColumn("name", repeat("name", 100)), ["key"]
        ).is_broadcast


def test_count_cooccurrences_matches_pair_enumeration(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "BLOCK_ROWS", 20)
    rng = random.Random(3)
    labels = ["", "a", "a ", "B", "～", "\U0001f600"]
    records = [
        (
            n % 3,
            rng.sample(labels, rng.randrange(7)),
            rng.sample(labels, rng.randrange(3)),
        )
        for n in range(500)
    ]
    sets_df = create_df(
        spark, records, "kind int, one array<string>, other array<string>"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        same_column_pairs = count_cooccurrences(sets_df, "one", keys=["kind"]).collect()
        cross_column_pairs = count_cooccurrences(sets_df, "one", "other").collect()
    assert {row[:3]: row.together for row in same_column_pairs} == Counter(
        (kind, *pair)
        for kind, left, _ in records
        for pair in combinations(sorted(left), 2)
    )
    assert {row[:2]: row.together for row in cross_column_pairs} == Counter(
        pair for _, left, right in records for pair in product(left, right)
    )


def test_diff_by_key_uses_null_safe_equality(spark):
    old_df = create_df(
        spark, [(1, 1), (2, None), (3, None), (4, 4), (None, 5)], "key int, value int"
    )
    new_df = create_df(
        spark, [(1, 1), (2, None), (3, 3), (5, None), (None, 6)], "key int, value int"
    )
    keys_by_action = defaultdict(set)
    for row in diff_by_key(old_df, new_df, ["key"]).collect():
        keys_by_action[row.action].add(row.key)
    assert keys_by_action == {"update": {3, None}, "delete": {4}, "insert": {5}}


def test_staged_files_are_written_to_shared_root_and_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(get_shared_root(spark)).path)
        assert staged_df.count() == 3
    assert not file.exists()


def test_staging_cleans_up_its_shuffle_files(spark):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            name
            for name in disk_manager.getAllFiles().mkString(" ").split()
            if "shuffle_" in name
        }

    files_before = list_shuffle_files()
    staged_df = stage(spark.range(100).repartition(3))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert staged_df.count() == 100


def test_staged_table_corruption_is_detected_without_checksum_files(spark):
    staged_df = stage(
        spark.range(5000, numPartitions=1).select(xxhash64("id").alias("noise"))
    )
    (file,) = Path(urlparse(staged_df.inputFiles()[0]).path).parent.iterdir()
    # Simulate data corruption by flipping one bit of a value.
    file_bytes = bytearray(file.read_bytes())
    file_bytes[len(file_bytes) // 2] ^= 1
    file.write_bytes(file_bytes)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        staged_df.collect()


def test_hot_key_in_lookup_table_is_distributed_across_partitions(spark, skewed):
    facts_df = create_df(
        spark, [(7, "a"), (7, "b"), (11, "c"), (None, "d")], "key long, fact string"
    )
    shuffle_conf = {"spark.sql.shuffle.partitions": "16"}
    with configured(spark, NO_BROADCASTS | NO_PARTITION_COALESCING | shuffle_conf):
        joined_df = Lookup(skewed, ["key"]).join_all(facts_df)
        actual = joined_df.select("*", spark_partition_id()).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        rows(facts_df.join(skewed, "key"))
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3
