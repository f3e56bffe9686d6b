"""Incremental, reversible removal of lines that occur in many documents.

A `LineIndex` keeps exact reference counts for all line keys. Each key shard also has a cuckoo
filter containing the keys that are common enough to be removed. The filters rule out nearly all
lines before the join with the counts. When documents are added or deleted, only keys that cross
the threshold are inserted into or deleted from the filters. The index never modifies source texts,
so a line is restored as soon as its document frequency falls below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)

from aislerank.llm.corpus import (
    MISSING_ID,
    ROW_KEY,
    join_results,
    doc_id,
    row_key,
    text,
    unpack_rows,
)
from aislerank.llm.cuckoo import CuckooFilter
from aislerank.llm.tasks import make_arrow_udf, make_struct_array
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.skew import salt_hot_keys
from aislerank.operators.staging import stage
from aislerank.session import get_shuffle_partitions
from aislerank.sinks.folders import Journal

TABLES = ("references", "counts", "filters")
FILTER_SCHEMA = "shard long, slots binary"
KEY_BYTES = 16


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for line deduplication.

    A line whose key has at least `min_length` code points and occurs in at least `min_documents`
    documents is kept only in the document with the highest id.

    Texts are split on line feeds. A line's key is the line with leading and trailing ASCII
    whitespace stripped and A to Z lowercased; it is stored as a 128-bit digest.
    """

    min_length: int = 20
    min_documents: int = 3

    def keys(self, lines: list[bytes]) -> Iterator[bytes | None]:
        """Yield the digest of each line's key, or None if the key is shorter than `min_length`."""
        for line in lines:
            key = line.strip().lower()
            is_eligible = (
                len(key) >= 4 * self.min_length or len(key.decode()) >= self.min_length
            )
            yield blake2b(key, digest_size=KEY_BYTES).digest() if is_eligible else None


DEFAULT_RULE = LineDedupRule()


@dataclass(frozen=True)
class LineIndex:
    """An immutable snapshot of the index; `insert` and `delete` return a new snapshot.

    An update rewrites the narrow tables below, recounts only the affected keys, and does not read
    the text of other documents. Rows that share an id count as one document. Rows with a null id
    also count as one document, which sorts first.

    Attributes:
        references: each distinct line `key` of each input row, along with the row key.
        counts: for each `key`, the number of `documents` containing it and the highest id, `owner`.
        filters: for each `shard` that has had common keys, the `slots` of its cuckoo filter.
    """

    rule: LineDedupRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        rule: LineDedupRule = DEFAULT_RULE,
        shards: int | None = None,
    ) -> LineIndex:
        """Index `docs`. `shards` defaults to the shuffle partition count and stays fixed."""
        shards = shards or get_shuffle_partitions(docs.sparkSession)
        references = stage(_extract_line_references(docs, rule))
        counts = stage(_count_documents_per_key(references))
        common_keys = counts.filter(_is_common(rule)).select(_shard_id(shards), "key")
        return cls(rule, shards, references, counts, stage(_build_filters(common_keys)))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Return a new index with `docs` upserted by id."""
        return self._replace(docs, stage(_extract_line_references(docs, self.rule)))

    def delete(self, docs: DataFrame) -> LineIndex:
        """Return a new index without the given `doc_id` values; unknown ids are ignored."""
        return self._replace(docs, self.references.limit(0))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from `text` and add `n_lines` and `n_dropped`.

        A null or empty text counts as one empty line and is left unchanged. A text with all lines
        removed becomes empty. Rows that were not indexed with the exact same text keep all lines.
        """
        owners = self.counts.filter(_is_common(self.rule)).select("key", "owner")
        duplicates = lookup_join(stage(self._suspects()), owners, ["key"]).filter(
            "doc != owner"
        )
        keys_to_drop = duplicates.groupBy(*ROW_KEY).agg(
            collect_set("key").alias("surplus")
        )
        cleaned = _remove_lines(self.rule, text("row.text"), col("surplus"))
        packed = join_results(docs, keys_to_drop).withColumn("result", cleaned)
        result = col("result").withField("text", coalesce("result.text", "row.text"))
        return unpack_rows(packed.withColumn("result", result))

    def save(self, path: str) -> None:
        """Write the index to a new folder, which can be loaded only once it is complete."""
        for name in TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"rule": asdict(self.rule), "shards": self.shards}
        Journal(self.counts.sparkSession, f"{path}/settings").add(settings, 1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = Journal(spark, f"{path}/settings").read(1)
        tables = [spark.read.parquet(f"{path}/{name}") for name in TABLES]
        return cls(LineDedupRule(**settings["rule"]), settings["shards"], *tables)

    def _replace(self, docs: DataFrame, added_refs: DataFrame) -> LineIndex:
        ids = docs.select(coalesce(doc_id(), lit(MISSING_ID)).alias("doc")).distinct()
        id_lookup = Lookup(ids, ["doc"])
        removed_refs = id_lookup.join(self.references, "left_semi")
        references = stage(
            id_lookup.join(self.references, "left_anti").unionByName(added_refs)
        )

        key_lookup = Lookup(
            removed_refs.unionByName(added_refs).select("key").distinct(), ["key"]
        )
        new_counts = stage(
            _count_documents_per_key(key_lookup.join(references, "left_semi"))
        )
        counts = stage(
            key_lookup.join(self.counts, "left_anti").unionByName(new_counts)
        )

        is_common = _is_common(self.rule)
        shard = _shard_id(self.shards)
        previously_common = key_lookup.join(self.counts.filter(is_common), "left_semi")
        crossings = (
            previously_common.select("key", lit(-1).alias("step"))
            .unionByName(
                new_counts.filter(is_common).select("key", lit(1).alias("step"))
            )
            .groupBy("key")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
            .select(shard, "key", "step")
        )
        by_shard = crossings.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        updated = stage(by_shard.applyInArrow(_update_filter, FILTER_SCHEMA))
        stale_shards = broadcast(updated.filter("slots IS NULL").select("shard"))
        shard_keys = (
            counts.filter(is_common).select(shard, "key").join(stale_shards, "shard")
        )
        filters = stage(
            updated.filter("slots IS NOT NULL").unionByName(_build_filters(shard_keys))
        )
        return LineIndex(self.rule, self.shards, references, counts, filters)

    def _suspects(self) -> DataFrame:
        """Return references that match their shard's filter, salting hot shards across tasks."""
        sharded = self.references.select("*", _shard_id(self.shards))
        lines, filters = salt_hot_keys(
            sharded, self.filters, ["shard"], xxhash64(*ROW_KEY)
        )
        cogrouped = lines.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(
            _probe_filter, "doc long, version long, key binary"
        )


def drop_common_lines(docs: DataFrame, rule: LineDedupRule = DEFAULT_RULE) -> DataFrame:
    """Index `docs` and remove their common lines; see `LineIndex.clean`."""
    return LineIndex.build(docs, rule).clean(docs)


def _extract_line_references(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    def line_keys(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        keys = [
            sorted(set(rule.keys(raw_text.split(b"\n"))) - {None})
            for raw_text in raw_texts
        ]
        return pa.array(keys, pa.list_(pa.binary()))

    keys = make_arrow_udf(line_keys, "array<binary>")(text())
    return docs.select(*row_key(), explode_outer(keys).alias("key")).filter(
        "key IS NOT NULL"
    )


def _remove_lines(
    rule: LineDedupRule, text_col: Column, drop_keys_col: Column
) -> Column:
    """Return a struct of the cleaned `text` (null if unchanged), `n_lines` and `n_dropped`."""

    def drop_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
        cleaned, (n_lines, n_dropped) = [None] * len(texts), np.zeros(
            (2, len(texts)), np.int64
        )
        rows = zip(texts.cast(pa.large_binary()).to_pylist(), keys.to_pylist())
        for i, (raw_text, drop_keys) in enumerate(rows):
            n_lines[i] = raw_text.count(b"\n") + 1
            if drop_keys := set(drop_keys or ()):
                lines = raw_text.split(b"\n")
                kept = [
                    line
                    for line, key in zip(lines, rule.keys(lines))
                    if key not in drop_keys
                ]
                cleaned[i], n_dropped[i] = b"\n".join(kept), len(lines) - len(kept)
        return make_struct_array(
            text=pa.array(cleaned, pa.string()), n_lines=n_lines, n_dropped=n_dropped
        )

    return_type = "text string, n_lines long, n_dropped long"
    return make_arrow_udf(drop_lines, return_type)(text_col, drop_keys_col)


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(
        count_distinct("doc").alias("documents"), F.max("doc").alias("owner")
    )


def _is_common(rule: LineDedupRule) -> Column:
    return col("documents") >= rule.min_documents


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("key"), lit(shards)).alias("shard")


def _key_hashes(rows: pa.Table) -> np.ndarray:
    """Return the first 8 bytes of each digest as an int64."""
    digests = rows["key"].combine_chunks().cast(pa.binary(KEY_BYTES))
    return np.frombuffer(digests.buffers()[1] or b"", np.int64, 2 * len(digests))[
        ::2
    ].copy()


def _build_filters(common_keys: DataFrame) -> DataFrame:
    def build_filter(shard: tuple, rows: pa.Table) -> pa.Table:
        slots = CuckooFilter.holding(_key_hashes(rows)).to_bytes()
        return pa.table({"shard": list(shard), "slots": [slots]})

    return common_keys.groupBy("shard").applyInArrow(build_filter, FILTER_SCHEMA)


def _update_filter(shard: tuple, crossings: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply key changes to a shard's filter; `slots` is null if the filter is missing or full."""
    slots = None
    if len(stored):
        cuckoo = CuckooFilter(stored["slots"][0].as_py())
        hashes = _key_hashes(crossings)
        is_insert = crossings["step"].to_numpy() > 0
        cuckoo.delete(hashes[~is_insert])
        slots = cuckoo.to_bytes() if cuckoo.insert(hashes[is_insert]) else None
    return pa.table({"shard": list(shard), "slots": pa.array([slots], pa.binary())})


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.select([*ROW_KEY, "key"])
    if not len(stored):
        return lines[:0]
    return lines.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(_key_hashes(lines))
    )
