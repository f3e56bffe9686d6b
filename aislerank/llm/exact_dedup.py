"""Exact deduplication by merging sorted runs of digests along binomial trees.

Each partition starts with a run of its own digests. In every round, small groups of tasks whose ids
differ in one digit exchange slices of their runs and merge them, keeping one entry per digest. Each
digest is thus reduced along its own tree to the task determined by its leading bits. No task ever
holds the whole run, and even a hot key that makes up a third of the corpus is reduced to one entry
per task after the first round. Only native Spark operators are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    conv,
    count,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from aislerank.llm.corpus import (
    ROW_KEY,
    WHITESPACE,
    doc_id,
    filter_by_row_keys,
    row_key,
)
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.staging import stage_with_metrics
from aislerank.session import get_shuffle_partitions

# To guard against digest collisions, an independent hash (`witness`) and the length must also match.
DEDUP_KEY = ["digest", "witness", "n_bytes"]


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the row with the most code points, breaking ties by
    smallest id, nulls last. If that row is repeated, exactly one copy is `kept`; all copies count
    toward `group_size`.

    `fan_in`, a power of two, is the number of runs that a task merges per round. With
    `compare_texts`, the members of every group are also compared byte by byte. This rescans the
    corpus, and raises an error on a hash collision instead of dropping a distinct text.
    """
    return _mark_duplicates(docs, fan_in, compare_texts).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    by_row_key = _mark_duplicates(docs, fan_in, compare_texts).groupBy(*ROW_KEY)
    key_stats = by_row_key.agg(
        count("*").alias("repeats"), bool_or("kept").alias("kept")
    )
    return filter_by_row_keys(docs, key_stats.filter("kept"))


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge `runs` numbered runs into the minimum `best` and total `group_size` per dedup key."""
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(f"fan_in must be a power of two from 2, got {fan_in}")
    total_bits = max((runs - 1).bit_length(), 1)
    bits_per_round = fan_in.bit_length() - 1
    digest_prefix = conv(F.hex(substring("digest", 1, 3)), 16, 10).cast("int")
    entries = entries.withColumn("run", col("run") % 2**total_bits)
    for merged_bits in range(0, total_bits, bits_per_round):
        stride = 2 ** min(merged_bits + bits_per_round, total_bits)
        target_run = col("run") - col("run") % stride + digest_prefix % stride
        entries = (
            entries.withColumn("run", target_run)
            .repartitionById(2**total_bits, "run")
            .sortWithinPartitions("run", *DEDUP_KEY)
            .groupBy("run", *DEDUP_KEY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return entries.drop("run")


def _mark_duplicates(docs: DataFrame, fan_in: int, compare_texts: bool) -> DataFrame:
    length = coalesce(F.length("text"), lit(0))
    normalized = docs.select(
        doc_id(), *row_key(), length.alias("length"), _text_without_whitespace()
    )
    entries, metrics = stage_with_metrics(
        normalized.select(
            "doc_id",
            *ROW_KEY,
            "length",
            *_identity(),
            spark_partition_id().alias("run"),
            monotonically_increasing_id().alias("entry"),
        ),
        last_run=F.max("run"),
    )
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "version", "entry")
    singletons = entries.select(
        "run", *DEDUP_KEY, sort_key.alias("best"), lit(1).alias("group_size")
    )
    num_runs = min(
        (metrics["last_run"] or 0) + 1, get_shuffle_partitions(docs.sparkSession)
    )
    duplicate_groups = (
        merge_runs(singletons, num_runs, fan_in)
        .filter("group_size > 1")
        .selectExpr(
            *DEDUP_KEY,
            "group_size",
            "best.doc_id AS keep_id",
            "best.entry AS keep_entry",
        )
    )
    with_groups = Lookup(duplicate_groups, DEDUP_KEY).join(entries, "left")
    if compare_texts:
        _check_hash_collisions(
            docs, with_groups.filter("group_size > 1").select("doc").distinct()
        )
    return with_groups.selectExpr(
        "doc_id",
        *ROW_KEY,
        "digest",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(entry = keep_entry, true) AS kept",
    )


def _check_hash_collisions(docs: DataFrame, duplicate_ids: DataFrame) -> None:
    texts = lookup_join(
        docs.select(*row_key(), "text"), duplicate_ids, ["doc"], "left_semi"
    )
    distinct_counts = (
        texts.select(_text_without_whitespace())
        .distinct()
        .groupBy(*_identity())
        .count()
    )
    if collision := distinct_counts.filter("count > 1").first():
        raise ValueError(f"different texts share the digest {collision.digest.hex()}")


def _text_without_whitespace() -> Column:
    raw_text = coalesce(col("text"), lit(""))
    normalized = reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, raw_text)
    return normalized.cast("binary").alias("bare")


def _identity() -> list[Column]:
    return [
        unhex(sha2("bare", 256)).alias("digest"),
        xxhash64("bare").alias("witness"),
        F.length("bare").alias("n_bytes"),
    ]
