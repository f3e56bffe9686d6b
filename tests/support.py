"""Test helpers, including comparison of Spark results with DuckDB SQL over the same files."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislerank import Warehouse
from aislerank.definitions import expand_definitions
from aislerank.sinks.tables import Table

# Spark settings that make small inputs use the same execution paths as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(spark, records, schema_ddl):
    """Create a DataFrame from tuples via Arrow, so scanning it does not start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def watched_shuffles():
    """Record the key columns and partition count of each hash shuffle in Parquet write plans."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        for keys, num_partitions in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan
        ):
            shuffles.append((set(re.findall(r"(\w+)#", keys)), int(num_partitions)))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


def run_sql(data_dir, sql):
    """Expand `${definition}` placeholders, run the SQL in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(expand_definitions(sql)).to_arrow_table()


def rows(df):
    """Collect a DataFrame's rows as plain tuples, sorted for comparison."""
    return _sort_records(df.collect())


def assert_matches_sql(df, data_dir, definition):
    """Assert that the DataFrame's columns and rows match the named SQL definition."""
    expected = run_sql(data_dir, f"${{{definition}}}")
    assert df.columns == expected.column_names
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    actual = _sort_records(actual)
    expected = _sort_records(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def track_sales_scans(spark, data_dir):
    """Return an instrumented warehouse and a function that reports its sales table scan count."""
    warehouse = Warehouse.open(spark, data_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tracked_df = warehouse.sales.mapInArrow(count_rows, warehouse.sales.schema)
    num_rows = warehouse.sales.count()
    return (
        warehouse.with_table("sales_order_item", tracked_df),
        lambda: rows_scanned.value / num_rows,
    )


def count_scanned_rows(df):
    """Count the rows output by the DataFrame's Parquet scans after data skipping."""
    static_plan_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.exchange.reuse": "false",
    }
    with configured(df.sparkSession, static_plan_settings):
        replanned_df = df.select("*")
        replanned_df.collect()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


@contextmanager
def failing_commit(table_name, after=0, once_done=False):
    """The block must end in a simulated crash at a commit to the named table.

    `after` commits to it succeed first. With `once_done`, the crash comes just after the commit.
    """
    original_commit, attempts = Table.commit, count()

    def commit_with_failure(table, *args):
        should_fail = table.path.endswith(f"/{table_name}") and next(attempts) == after
        if once_done or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise OSError("simulated crash")

    with patch.object(Table, "commit", commit_with_failure), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_records(records):
    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(_normalise_value, records), key=non_float_sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
