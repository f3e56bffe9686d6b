"""Queries that run each operator on a full stored table and return one compact row per input row.

Each query takes a session and a folder containing `documents.parquet`, plus `labels.parquet` or
`embeddings.parquet` where needed. Texts and token lists are reported as checksums, which makes the
results small enough to audit and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from aislerank.llm.bpe import ids_sha256, with_decoded_text, with_token_ids
from aislerank.llm.corpus import doc_id, read_input, text_bytes, with_struct_fields
from aislerank.llm.embedding_dedup import find_similar_vectors
from aislerank.llm.exact_dedup import find_exact_duplicates
from aislerank.llm.jaccard_join import find_near_duplicates
from aislerank.llm.line_dedup import drop_common_lines
from aislerank.llm.mixing import fit_mixture, text_profile, with_copies
from aislerank.llm.quality import fit_quality_model, text_statistics
from aislerank.llm.sharding import assign_shards, record_size
from aislerank.llm.substring_dedup import drop_repeated_substrings
from aislerank.llm.token_counts import count_line_tokens
from aislerank.llm.vocabulary import load_vocabulary
from aislerank.operators.staging import stage

# Exponent applied to each margin's shares to upweight rare sources, languages and topics.
BALANCED_MIX = {"source": 0.7, "lang": 0.7, "topic": 0.7}


def is_held_out() -> Column:
    """Flag the third of documents held out for evaluation; null ids are never held out."""
    return coalesce(crc32(doc_id().cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "labels").filter(~is_held_out())


def with_token_checksums(docs: DataFrame) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and checksums of the token ids and the decoded text."""
    vocabulary = load_vocabulary()
    encoded = with_token_ids(docs, vocabulary)
    checksums = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": ids_sha256(col("token_ids")),
        "decoded_sha256": sha2("decoded", 256),
    }
    return with_decoded_text(encoded, vocabulary).withColumns(checksums).drop("decoded")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its component and a keep flag."""
    return find_similar_vectors(read_input(spark, folder, "embeddings"), threshold=0.95)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, fitting on the training labels only."""
    features = stage(read_input(spark, folder).select(doc_id(), text_statistics()))
    model = fit_quality_model(features, read_training_labels(spark, folder))
    score = model.score(col("statistics")).alias("score")
    scored = features.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a checksum of the remaining text."""
    cleaned = drop_common_lines(read_input(spark, folder).select(doc_id(), "text"))
    checksum = sha2(text_bytes(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cell, sampling probability and keep flag under `BALANCED_MIX`."""
    docs = with_struct_fields(read_input(spark, folder), text_profile())
    sampled = with_copies(docs, fit_mixture(docs, BALANCED_MIX))
    return sampled.selectExpr(
        "doc_id", *BALANCED_MIX, "n_tokens", "rate AS probability", "copies > 0 AS kept"
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and component at a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_input(spark, folder), width=5, threshold=0.75)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated 400-byte substrings; return removal counts and a checksum of the remainder."""
    docs = read_input(spark, folder).select(doc_id(), "text")
    return drop_repeated_substrings(docs, window=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token counts: total, first line, remaining lines and per line."""
    counts = count_line_tokens(
        read_input(spark, folder), load_vocabulary(), rule="largest"
    )
    return counts.selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(section_tokens[0]) AS lead_tokens",
        "n_tokens - bigint(section_tokens[0]) AS body_tokens",
        "n_crossing",
        "cast(section_tokens AS array<bigint>) AS line_tokens",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = with_token_checksums(read_input(spark, folder))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and which member is kept."""
    return find_exact_duplicates(read_input(spark, folder))


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 40 size-balanced shards by source, language and length."""
    checksum = crc32(text_bytes()).alias("text_crc32")
    docs = read_input(spark, folder)
    records = stage(
        docs.select(doc_id(), record_size().alias("size"), checksum, "source", "lang")
    )
    sharded = assign_shards(
        records, ["source", "lang", "size"], 40, "bytes", col("size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )
