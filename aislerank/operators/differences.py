"""Row-level diffs between two keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per inserted, deleted or updated key, with the change type in `action`.

    Each side's non-key columns are returned as the structs `old` and `new`, which are null where
    the key is absent. Keys must be unique on each side. Key and value comparisons are null-safe.
    """
    value_cols = ", ".join(column for column in new.columns if column not in keys)
    before = old.selectExpr(
        *[f"{key} AS old_{key}" for key in keys], f"struct({value_cols}) AS old"
    )
    after = new.selectExpr(*keys, f"struct({value_cols}) AS new")
    join_condition = expr(" AND ".join(f"{key} <=> old_{key}" for key in keys))
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.join(after, join_condition, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *[f"coalesce({key}, old_{key}) AS {key}" for key in keys],
            f"{action} AS action",
            "old",
            "new",
        )
    )
