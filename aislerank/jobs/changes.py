"""Change data capture (CDC) jobs that apply order line changes to stored sales and RFM values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from aislerank.operators.differences import diff_by_key
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_recent_sales
from aislerank.plans.scoring import LEVEL1, compute_member_rfm_values
from aislerank.plans.summaries import CategorisedSales, CategoryLookup
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.keyed import KeyedTable
from aislerank.sinks.tables import Table
from aislerank.sources.schemas import ORDER_LINE_SCHEMA
from aislerank.sources.warehouse import Source, Warehouse


class OrderLines:
    """Sales table with one row per order line and the last `change_id` applied to it.

    Deleted lines are kept as tombstones, so that an older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/order_lines", ["order_item_id"])

    def load_once(self, sales: DataFrame) -> None:
        """Initialize the table from the deduplicated sales if it does not exist."""
        if not self.table.exists():
            order_lines = sales.selectExpr(
                *ORDER_LINE_SCHEMA, "bigint(NULL) AS change_id", "false AS deleted"
            )
            self.table.replace_distinct(order_lines)

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT deleted").drop("deleted")

    def pending(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each order line, if it is newer than the stored version."""
        line_struct = struct(
            *ORDER_LINE_SCHEMA, "change_id", expr("op = 'D' AS deleted")
        )
        latest_changes = changes.groupBy("order_item_id").agg(
            max_by(line_struct, "change_id").alias("line")
        )
        applied_changes = self.table.rows_for(changes).filter("change_id IS NOT NULL")
        return (
            latest_changes.select("line.*")
            .join(
                applied_changes.selectExpr("order_item_id", "change_id AS seen"),
                "order_item_id",
                "left",
            )
            .filter("seen IS NULL OR change_id > seen")
            .drop("seen")
        )


class CustomerValues:
    """Incrementally maintained level-1 RFM values, equal to a full recompute from `OrderLines`.

    `placement` maps items to categories, and `customers` is a SQL predicate selecting the customers
    to include. Eligible order lines are also stored in a second table organized by customer, so
    that applying a change reads only the affected customers' lines.
    """

    def __init__(
        self,
        folder: str,
        placement: DataFrame,
        settings: Settings,
        customers: str = "true",
    ):
        spark = placement.sparkSession
        self.lines = OrderLines(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/customer_values", LEVEL1.member)
        self._sales = KeyedTable(
            spark, f"{folder}/counted_sales", ["order_item_id", "customer_id"]
        )
        self._intended = Table(spark, f"{folder}/changes_in_progress")
        self._used_placement = Table(spark, f"{folder}/placement")
        self._placement = Lookup(
            placement, ["item_id"], catalog=expr("bit_xor(xxhash64(*))")
        )
        self._categories = CategoryLookup.of(self._placement)
        self._settings = settings
        self._customers = customers

    def load_once(self, sales: DataFrame) -> None:
        """Initialize the order lines and sync the RFM values with the current window and catalog.

        A window change triggers a full refresh. A catalog change recomputes only the customers who
        bought recategorized items.
        """
        window = self._settings.window()
        current_catalog_hash = self._placement.metrics["catalog"] or 0
        scope = f"{window.first}/{window.last}/{self._settings.completed_status}"
        self.lines.load_once(sales)
        if self._sales.head().tags.get("scope") != scope:
            self._sales.replace(self._counted(self.lines.read()), scope=scope)

        stored_tags = self.table.head().tags
        stored_catalog_hash = self._used_placement.head().tags.get("catalog")
        if (
            stored_tags.get("scope") != scope
            or stored_tags.get("catalog") != stored_catalog_hash
        ):
            rfm_values = self._values(self._sales.read(), self._categories)
            self.table.replace(rfm_values, scope=scope, catalog=current_catalog_hash)
        elif stored_catalog_hash != current_catalog_hash:
            old_mapping = self._used_placement.read()
            new_mapping = self._placement.frame
            changed_items = (
                old_mapping.exceptAll(new_mapping)
                .union(new_mapping.exceptAll(old_mapping))
                .select("item_id")
                .distinct()
            )
            affected_sales = lookup_join(
                self._sales.read(), changed_items, ["item_id"], "left_semi"
            )
            self._recompute(affected_sales, catalog=current_catalog_hash)
        if stored_catalog_hash != current_catalog_hash:
            self._used_placement.replace(
                self._placement.frame, catalog=current_catalog_hash
            )

    def apply(self, changes: DataFrame) -> DataFrame:
        """Update RFM values and order lines, and return the changed (category, customer) pairs.

        This takes several commits, so the changes are first saved to a write-ahead log. If a call
        fails between commits, the next call replays the logged changes before processing new ones.
        """
        if self._intended.head().version > self.lines.table.head().tags.get(
            "finished", 0
        ):
            self._finish()
        self._intended.replace(self.lines.pending(changes))
        return self._finish()

    def _finish(self) -> DataFrame:
        """Apply the changes in the write-ahead log. Every step except the last is safe to retry."""
        pending_changes = self._intended.read()
        old_versions = stage(
            self._counted(
                self.lines.table.rows_for(pending_changes).filter("NOT deleted")
            )
        )
        new_versions = self._counted(pending_changes.filter("NOT deleted"))
        self._sales.merge(new_versions, removed=old_versions)
        value_changes = self._recompute(old_versions.unionByName(new_versions))
        self.lines.table.merge(pending_changes, finished=self._intended.head().version)
        return value_changes

    def _recompute(self, affected_sales: DataFrame, **tags: int) -> DataFrame:
        """Recompute RFM values from the stored order lines of the customers in `affected_sales`.

        A max date or distinct count cannot be updated by subtracting the removed rows.
        """
        affected_customers = stage(affected_sales.select("customer_id").distinct())
        stored_values, sales = run_concurrently(
            affected_customers.sparkSession,
            lambda: self.table.rows_for(affected_customers, ["customer_id"]),
            lambda: stage(
                self._sales.rows_for(affected_customers, ["customer_id"]).drop(
                    "order_item_id"
                )
            ),
        )
        recomputed_values = self._values(sales, self._categories.narrowed_to(sales))
        value_changes = diff_by_key(stored_values, recomputed_values, LEVEL1.member)
        value_changes = stage(value_changes.select(*LEVEL1.member, "action", "new.*"))
        upserts, deletes = (
            value_changes.filter(f"action {operator} 'delete'")
            for operator in ("<>", "=")
        )
        self.table.merge(upserts.drop("action"), removed=deletes, **tags)
        return value_changes

    def _counted(self, order_lines: DataFrame) -> DataFrame:
        sales = get_recent_sales(order_lines, self._settings).filter(self._customers)
        return sales.select(
            *self._sales.keys, "order_id", "item_id", "sale_date_id", "nmv"
        )

    def _values(self, sales: DataFrame, placement: CategoryLookup) -> DataFrame:
        source = CategorisedSales(sales, placement, ["customer_id"])
        return compute_member_rfm_values(source, LEVEL1.member, self._settings.window())


def sales_change_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored order lines and return the non-deleted lines.

    For each line, the change with the highest `change_id` applies: a delete removes the line, and
    any other operation upserts the full row. Changes may arrive out of order, across several calls
    and more than once.
    """
    warehouse = Warehouse.open(spark, source)
    order_lines = OrderLines(spark, resolve_output_folder(spark, output_dir))
    order_lines.load_once(warehouse.sales)
    order_lines.table.merge(order_lines.pending(warehouse.table("order_item_change")))
    return order_lines.read()


def rfm_values_incremental(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update known customers' stored level-1 RFM values from the change log.

    Only customers whose order lines changed are recomputed and written. Returns the (category,
    customer) pairs that were inserted, updated or deleted, with their new values.
    """
    warehouse = Warehouse.open(spark, source)
    customer_values = CustomerValues(
        f"{resolve_output_folder(spark, output_dir)}/incremental_values",
        catalog.get_categories_at_level(warehouse.products),
        settings,
        KNOWN_CUSTOMER,
    )
    customer_values.load_once(warehouse.sales)
    return customer_values.apply(warehouse.table("order_item_change"))
