"""Helpers to read a corpus and join results back to its rows, for any ids and input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from aislerank.operators.lookup import Lookup
from aislerank.operators.staging import stage

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

# Join key that identifies a row without carrying its text. It is never null, and it distinguishes
# different texts that share an id.
ROW_KEY = ["doc", "version"]
MISSING_ID = -(2**63)


def read_input(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias("text")


def text_bytes(column: str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def row_key() -> list[Column]:
    return [
        coalesce(doc_id(), lit(MISSING_ID)).alias("doc"),
        xxhash64(text_bytes()).alias("version"),
    ]


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the `result` struct to `docs` as top-level columns."""
    return unpack_rows(docs.select(struct("*").alias("row"), result.alias("result")))


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions; add the row key and `columns`."""
    return docs.select(struct("*").alias("row"), *row_key(), *columns)


def unpack_rows(packed: DataFrame) -> DataFrame:
    """Flatten the `row` and `result` structs in that order; `result` wins on name collisions."""
    result_cols = {name.lower() for name in packed.schema["result"].dataType.names}
    passthrough_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "result.*"
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """The packed rows beside their `findings`, which have at most one row for each row key.

    Findings grow with the corpus, so they are shuffled. Only a row that is itself repeated can make
    a key hot, and Spark splits that on its own.
    """
    return pack_rows(docs).join(stage(results).hint("merge"), ROW_KEY, "left")


def filter_by_row_keys(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each row key in `selected_keys`.

    The `repeats` column of `selected_keys` holds the row count per key, so that only duplicate rows
    are shuffled for deduplication.
    """
    lookup = Lookup(
        selected_keys.select(*ROW_KEY, "repeats"), ROW_KEY, most=F.max("repeats")
    )
    rows = lookup.join(pack_rows(docs))
    if (lookup.metrics["most"] or 0) > 1:
        deduplicated = rows.filter("repeats > 1").dropDuplicates(ROW_KEY)
        rows = rows.filter("repeats = 1").unionByName(deduplicated)
    return rows.select("row.*")
