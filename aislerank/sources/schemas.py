"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Order line columns, in the field order of the point-of-sale extract files.
ORDER_LINE_SCHEMA = {
    "order_item_id": "bigint",
    "customer_id": "bigint",
    "order_id": "bigint",
    "item_id": "bigint",
    "cart_finalize_date_id": "int",
    "nmv": "decimal(18,4)",
    "order_status": "int",
}

SCHEMAS = {
    "sales_order_item": {**ORDER_LINE_SCHEMA, "loaded_at": "timestamp_ntz"},
    "dim_product": {
        "product_item_id": "bigint",
        "category_level1": "string",
        "category_level1_name": "string",
        "category_level1_name_fa": "string",
        "category_level2": "string",
        "category_level2_name": "string",
        "leaf": "string",
        "leaf_name": "string",
    },
    "dim_date": {"date_id": "bigint", "day_lag": "int"},
    "dim_recency": {"recency_id": "bigint", "recency_score": "string"},
    "dim_frequency": {"frequency_id": "bigint", "frequency_score": "string"},
    "dim_monetary": {"monetary_id": "bigint", "monetary_score": "string"},
    "order_item_change": {
        "change_id": "bigint",
        "op": "string",
        **ORDER_LINE_SCHEMA,
        "changed_at": "timestamp_ntz",
    },
    "sales_extract_line": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_text": "string",
    },
    "campaign": {
        "campaign_id": "bigint",
        "campaign_name": "string",
        "category_level1": "string",
        "cost_per_contact": "decimal(18,4)",
    },
    "campaign_contact": {
        "contact_id": "bigint",
        "campaign_id": "bigint",
        "customer_id": "bigint",
        "is_control": "boolean",
        "contacted_at": "timestamp_ntz",
    },
}


class InputError(ValueError):
    """Raised when an input table fails validation and would produce incorrect results."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table`; raise InputError listing any missing or mistyped."""
    expected_types = SCHEMAS[table]
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise InputError(f"{table}: {'; '.join(errors)}")
    return (
        df if list(actual_types) == list(expected_types) else df.select(*expected_types)
    )
