"""Skew-aware aggregation of sales by category and customer, with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.skew import compute_key_skew
from aislerank.operators.staging import stage
from aislerank.session import run_concurrently, estimate_task_count


class CategoryLookup(NamedTuple):
    """Item-to-category lookup, split into a pre-shuffle join and a post-shuffle broadcast join.

    A small catalog needs only the broadcast join. A large one is dictionary-encoded, as it has far
    fewer distinct profiles (an item's set of mapping rows) than items: `early` adds the profile id,
    `kind`, to each sale, and `late` expands that id into the mapping rows.
    """

    early: Lookup | None
    late: Lookup | None

    @classmethod
    def of(cls, item_lookup: Lookup) -> CategoryLookup:
        """Build a `CategoryLookup` from a lookup keyed by `item_id`."""
        if item_lookup.is_broadcast:
            return cls(None, item_lookup)
        value_columns = [
            column for column in item_lookup.frame.columns if column != "item_id"
        ]
        if not value_columns:
            return cls(item_lookup, None)
        profile = sort_array(collect_list(struct(*value_columns))).alias("profile")
        item_profiles = stage(item_lookup.frame.groupBy("item_id").agg(profile))
        profile_ids = Lookup(
            item_profiles.groupBy("profile").agg(F.min("item_id").alias("kind")),
            ["profile"],
        )
        profile_rows = Lookup(
            profile_ids.frame.select("kind", inline("profile")), ["kind"]
        )
        if not profile_rows.is_broadcast:
            return cls(item_lookup, None)
        return cls(
            Lookup(profile_ids.join(item_profiles).drop("profile"), ["item_id"]),
            profile_rows,
        )

    def narrowed_to(self, sales: DataFrame) -> CategoryLookup:
        """Prune the pre-shuffle lookup for a small set of `sales`; see `Lookup.narrowed_to`."""
        return self._replace(early=self.early and self.early.narrowed_to(sales))


class CategorisedSales:
    """Sales joined with `placement`, an item-to-category mapping, and partitioned by a key.

    The key is one of `key_columns`, such as `customer_id`. The sales are shuffled by it once, while
    they are still narrow and before the fan-out across levels; aggregations and window functions on
    that key then need no further shuffle. One narrow scan detects the hot keys of all key columns
    (stored in `giants`): values with too many rows for one task, such as a reseller or the guests'
    null id.
    """

    def __init__(
        self,
        sales: DataFrame,
        placement: DataFrame | CategoryLookup,
        key_columns: Sequence[str],
        how: str = "inner",
    ):
        spark = sales.sparkSession

        def build_category_lookup() -> CategoryLookup:
            if isinstance(placement, CategoryLookup):
                return placement
            return CategoryLookup.of(Lookup(placement, ["item_id"]))

        def collect_skew_stats() -> tuple[int, list]:
            unpivoted_keys = sales.select(
                posexplode(array(*key_columns)).alias("column", "owner")
            )
            skew_stats = compute_key_skew(unpivoted_keys, ["column", "owner"])
            return skew_stats.rows // len(key_columns), skew_stats.hot.collect()

        lookups, (row_count, hot_keys) = run_concurrently(
            spark, build_category_lookup, collect_skew_stats
        )
        self._sales, self._how = sales, how
        self._early, self._late = lookups
        self.tasks = estimate_task_count(spark, row_count)
        self.giants = {
            name: [row.owner for row in hot_keys if row.column == index]
            for index, name in enumerate(key_columns)
        }

    def in_parts(self, key_column: str, split_by: Column | str) -> DataFrame:
        """Return all categorised sales from one scan, partitioned by `key_column` and `part`.

        `part` is a salt, derived from the hash of `split_by` for hot keys and null otherwise.
        """
        salt = when(
            self._is_giant(key_column), pmod(F.hash(split_by), lit(4 * self.tasks))
        )
        partition_columns = (
            [key_column, "part"] if self.giants[key_column] else [key_column]
        )
        return self._placed(self._sales.withColumn("part", salt), partition_columns)

    def summarised(
        self, key_column: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply an aggregation that cannot be merged from salted partial results.

        Hot keys are aggregated separately, at the cost of a second scan.
        """
        if not self.giants[key_column]:
            return aggregate(self._placed(self._sales, [key_column]))
        is_hot_key = self._is_giant(key_column)
        regular_sales = self._placed(
            self._sales.filter(~is_hot_key.eqNullSafe(True)), [key_column]
        )
        hot_key_sales = self._placed(self._sales.filter(is_hot_key), [])
        return aggregate(regular_sales).unionByName(aggregate(hot_key_sales))

    def _is_giant(self, key_column: str) -> Column:
        in_hot_keys = col(key_column).isin(
            [key for key in self.giants[key_column] if key is not None]
        )
        return (
            in_hot_keys | isnull(key_column)
            if None in self.giants[key_column]
            else in_hot_keys
        )

    def _placed(self, sales: DataFrame, partition_columns: list[str]) -> DataFrame:
        if self._early:
            sales = self._early.join(sales, self._how)
        if partition_columns:
            sales = sales.repartition(self.tasks, *partition_columns)
        return self._late.join(sales, self._how) if self._late else sales


def aggregate_sales_by_key(
    key_column: str,
    sales: DataFrame,
    placement: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Apply `aggregate` to `CategorisedSales`.

    `aggregate` must process each value of `key_column` independently.
    """
    return CategorisedSales(sales, placement, [key_column], how).summarised(
        key_column, aggregate
    )
