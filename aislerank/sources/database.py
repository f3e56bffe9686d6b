"""JDBC access to a relational database for reading input tables and writing results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# The numeric column used to range-partition parallel reads of each growing table.
JDBC_PARTITION_COLUMNS = {
    "sales_order_item": "order_item_id",
    "dim_product": "product_item_id",
    "order_item_change": "change_id",
    "sales_extract_line": "line_id",
    "campaign_contact": "contact_id",
    "rfm_snapshot_l1": "customer_id",
    "rfm_snapshot_hier": "customer_id",
}

# Table rename statements for dialects with non-standard syntax.
RENAME_STATEMENTS = {
    "sqlserver": "EXEC sp_rename '{}', '{}'",
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
}


class Database:
    """A database at a JDBC `url`; `properties` holds credentials and other connection options.

    Each read or write uses at most `max_connections` concurrent connections to limit server load.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections

    def read(self, table: str) -> DataFrame:
        """Read a table with predicate pushdown and column pruning."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self._properties,
        }
        if table not in JDBC_PARTITION_COLUMNS:
            return self.spark.read.jdbc(self._url, table, properties=options)
        column = f'"{JDBC_PARTITION_COLUMNS[table]}"'
        lower_bounds = [
            f"{column} >= {start}" for start in self._range_starts(table, column)[1:]
        ]
        ranges = pairwise([f"{column} IS NOT NULL", *lower_bounds, "1 = 0"])
        predicates = [
            f"{column} IS NULL",
            *(f"{start} AND NOT ({stop})" for start, stop in ranges),
        ]
        df = self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=options
        )
        return df.coalesce(self._connections)

    def _range_starts(self, table: str, column: str) -> list[int]:
        """Return the lower bounds of ranges with roughly equal row counts.

        Spark's equal-width partitioning would put nearly all rows in one task if a few IDs are
        outliers. Instead, oversized ranges are bisected until they are small enough.
        """
        stats_query = (
            f"SELECT COUNT({column}), MIN({column}), MAX({column}) FROM {table}"
        )
        with self.transaction() as txn:
            pending_ranges, lower_bounds = txn.numbers(stats_query), []
            max_rows_per_range = 1.5 * pending_ranges[0][0] / self._connections
            while pending_ranges:
                row_count, low, high = pending_ranges.pop()
                if row_count <= max_rows_per_range or low == high:
                    lower_bounds.append(low)
                    continue
                midpoint = (low + high) // 2
                for subrange in (f"{low} AND {midpoint}", f"{midpoint + 1} AND {high}"):
                    pending_ranges += txn.numbers(
                        f"{stats_query} WHERE {column} BETWEEN {subrange}"
                    )
        return sorted(lower_bounds)

    def append(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Append rows, creating the table if needed with `column_types` overriding the defaults."""
        writer = df.write.options(batchsize=10000, numPartitions=self._connections)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self._url, table, "append", self._properties)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the connection's schema (case-insensitive)."""
        with self.transaction() as txn:
            return table.lower() in map(str.lower, txn.tables())

    def swap_in(self, staging_table: str, target_table: str) -> None:
        """Rename `staging_table` to `target_table` in one transaction, then drop the old target."""
        backup_table = f"{staging_table}_old"
        target_exists = self.has_table(target_table)
        renames = [(target_table, backup_table)] * target_exists + [
            (staging_table, target_table)
        ]
        with self.transaction() as txn:
            for names in renames:
                txn.execute(self._rename_statement(*names))
        if target_exists:
            with self.transaction() as txn:
                txn.execute(f"DROP TABLE {backup_table}")

    def _rename_statement(self, old_name: str, new_name: str) -> str:
        dialect = self._url.split(":")[1]
        return RENAME_STATEMENTS.get(dialect, "ALTER TABLE {} RENAME TO {}").format(
            old_name, new_name
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        # Spark's connection factory also finds JDBC drivers added with --jars or --packages.
        jvm = self.spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self._properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self._url, "unused", scala_properties
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection.createStatement())
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class Transaction:
    """Executes raw SQL statements on an open JDBC connection."""

    def __init__(self, statement: Any):
        self._statement = statement

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def tables(self) -> list[str]:
        """Return the table names in the connection's schema."""
        connection = self._statement.getConnection()
        names = []
        namespace = (connection.getCatalog(), connection.getSchema())
        result_set = connection.getMetaData().getTables(*namespace, "%", None)
        while result_set.next():
            names.append(result_set.getString("TABLE_NAME"))
        return names

    def numbers(self, sql: str) -> list[list[int]]:
        """Fetch a small query result as rows of integers. NULL is returned as 0."""
        result_set = self._statement.executeQuery(sql)
        rows = []
        column_count = result_set.getMetaData().getColumnCount()
        while result_set.next():
            rows.append(
                [result_set.getLong(index + 1) for index in range(column_count)]
            )
        return rows
