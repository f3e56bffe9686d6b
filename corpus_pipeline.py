"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py SOURCE OUTPUT [--work-dir FOLDER]

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Null text is treated as empty, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct

from aislerank.llm.corpus import doc_id, read_input, with_struct_fields
from aislerank.llm.jaccard_join import drop_near_duplicates
from aislerank.llm.line_dedup import drop_common_lines
from aislerank.llm.mixing import fit_mixture, sample_mixture, text_profile
from aislerank.llm.quality import fit_quality_model, keep_good, text_statistics
from aislerank.llm.queries import (
    BALANCED_MIX,
    read_training_labels,
    with_token_checksums,
)
from aislerank.operators.staging import releasing_shuffles, scratch_scope, stage
from aislerank.session import build_session
from aislerank.sinks.folders import Journal, ScratchFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    features = stage(docs.select(doc_id(), text_statistics()))
    return keep_good(
        docs, fit_quality_model(features, read_training_labels(spark, sf_dir))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last of those documents.

    No documents are dropped. `n_chars` is updated where the text changes.
    """
    metadata = struct("*").withField("text", lit("")).alias("others")
    cleaned = drop_common_lines(docs.select("doc_id", "text", metadata))
    row = col("others").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = expr("if(n_dropped > 0, length(text), others.n_chars)")
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (word 5-gram Jaccard >= 0.75)."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the balanced token proportions."""
    projected = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("original")
    )
    profiled = with_struct_fields(projected, text_profile())
    return sample_mixture(profiled, fit_mixture(profiled, BALANCED_MIX)).select(
        "original.*"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and checksums of the ids and the decoded text."""
    return with_token_checksums(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", balance_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, materialising each stage's output as Parquet.

    A stage's temporary tables are removed as soon as its output is written. With `work_dir`, the
    outputs persist after the application exits, along with a journal of row counts per stage. A
    rerun on the same input files resumes after the last completed stage; if the files have changed,
    it starts from the beginning.
    """
    folder = (
        f"{work_dir}/{_fingerprint_inputs(spark, sf_dir)}"
        if work_dir
        else ScratchFolder(spark).path
    )
    journal = Journal(spark, f"{folder}/finished")
    docs = read_input(spark, sf_dir)
    for stage_number, (stage_name, apply_stage) in enumerate(STAGES, 1):
        if stage_number > journal.last_number():
            output_name = f"{stage_name}-{uuid.uuid4().hex}"
            observation = Observation()
            with scratch_scope(spark), releasing_shuffles(spark):
                output_df = apply_stage(spark, docs, sf_dir).observe(
                    observation, count("*").alias("kept")
                )
                output_df.write.parquet(f"{folder}/{output_name}")
            journal.add(
                {"stage": stage_name, "result": output_name, **observation.get},
                stage_number,
            )
        docs = spark.read.parquet(f"{folder}/{journal.read(stage_number)['result']}")
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without opening them."""
    table_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    files = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    (fingerprint,) = files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"input-{fingerprint}"


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, so that a rerun resumes"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source, args.work_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
