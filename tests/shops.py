"""Small retail test datasets. All rows are synthetic, including the deliberately invalid ones."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aislerank.functions.dates import date_id
from aislerank.sources.schemas import ORDER_LINE_SCHEMA, SCHEMAS

TODAY = date(2025, 7, 1)
MIDNIGHT = datetime(2025, 7, 1)
HEADER = "|".join(ORDER_LINE_SCHEMA)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_id_days_ago(days):
    return date_id(TODAY - timedelta(days=days))


def write_table(path, table_name, rows):
    """Write tuples or dicts to Parquet using the declared input schema for `table_name`."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop_tables(data_dir, **tables):
    """Write all input tables to `data_dir` and return its path.

    Unspecified tables are empty, except the date and RFM score dimensions, which have default rows.
    Pass None to skip a table.
    """
    defaults = {
        "dim_date": [(date_id_days_ago(lag), lag) for lag in range(-183, 1278)],
        "dim_recency": zip((10, 20, 30, 40, 50), "54321"),
        "dim_frequency": zip((10, 20, 30, 40, 50), "12345"),
        "dim_monetary": zip((10, 20, 30, 40, 50), "12345"),
    }
    for table_name, rows in (dict.fromkeys(SCHEMAS, ()) | defaults | tables).items():
        if rows is not None:
            write_table(Path(data_dir) / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_sale(line_id, customer, days_ago, nmv=10, item=1, **overrides):
    """Build the line item of a completed single-line order, loaded on the day of the sale."""
    return {
        "order_item_id": line_id,
        "customer_id": customer,
        "order_id": line_id,
        "item_id": item,
        "cart_finalize_date_id": date_id_days_ago(days_ago),
        "nmv": None if nmv is None else Decimal(nmv),
        "order_status": 4,
        "loaded_at": MIDNIGHT - timedelta(days=days_ago),
    } | overrides


def make_product(item, level1="food", level2="fruit", leaf="apples", **category_names):
    category_keys = {"category_level1": level1, "category_level2": level2, "leaf": leaf}
    return {"product_item_id": item} | category_keys | category_names


def make_change_record(change_id, op, order_line):
    return order_line | {"change_id": change_id, "op": op, "changed_at": MIDNIGHT}


def make_edge_case_tables(seed=7):
    """Generate dirty data with skewed customer, item and order keys and a heavily duplicated row."""
    rng = random.Random(seed)

    def maybe_replace(default, *edge_cases, rate=0.04):
        return rng.choice(edge_cases) if rng.random() < rate else default

    # The last two keys sort one way by code point and the other way in UTF-16.
    keys = ["A", "a", "A ", " A", "", " ", "B", "é", "É", 'q"|,', "～", "\U0001f600"]
    products = [
        make_product(None),
        make_product(41, None, None, None),
        make_product(42, "free", "free", "free"),
    ]
    for item in [*range(1, 41), *rng.choices(range(1, 41), k=25)]:
        category_path = (
            keys[item % 12] if item % 3 else "A",
            keys[item % 7],
            keys[item * 5 % 12],
        )
        products.append(
            make_product(
                item,
                *(maybe_replace(key, None, *keys, rate=0.2) for key in category_path),
                category_level1_name=rng.choice(["x", "y", None]),
                category_level1_name_fa=rng.choice(["كتاب", "کتاب", None]),
                category_level2_name=maybe_replace("z", None, ""),
                leaf_name=rng.choice(keys[-2:]),
            )
        )
    products += rng.choices(products, k=30)

    boundary_dates = [
        date_id_days_ago(days)
        for days in (0, 1, 30, 31, 89, 90, 120, 121, 369, 370, 750, 751, 840, 841)
    ]
    edge_case_dates = [
        None,
        0,
        -20250101,
        20250230,
        20240229,
        20230229,
        20251301,
        2025011,
        99991231,
    ]
    large_amounts = [Decimal("99999999999999.9999"), Decimal("99999999999999.9998")]

    def make_order_line(line_id):
        order_id = rng.randrange(900)
        order_date_id = date_id_days_ago(order_id * 7 % 1100 - 5)
        amount = Decimal(rng.choice([5, 10, rng.randrange(10**6) / Decimal(10**4)]))
        return {
            "order_item_id": line_id,
            "customer_id": maybe_replace(
                order_id % 110 if order_id % 3 else -(2**63), None, 0, 2**63 - 1
            ),
            "order_id": maybe_replace(order_id, None, 1, 1, rate=0.1),
            "item_id": maybe_replace(
                rng.choice([3, order_id % 40, rng.randrange(41)]), None, 41, 99
            ),
            "cart_finalize_date_id": maybe_replace(
                order_date_id, *boundary_dates, *edge_case_dates, 19991231, rate=0.08
            ),
            "nmv": maybe_replace(
                amount,
                None,
                None,
                Decimal(0),
                Decimal(-500),
                Decimal(-5),
                *large_amounts,
            ),
            "order_status": maybe_replace(4, None, 1, 5, rate=0.1),
        }

    def random_timestamp():
        return MIDNIGHT - timedelta(
            days=rng.randrange(400), hours=rng.choice([0, 0, 12])
        )

    sales = [
        make_order_line(line_id) | {"loaded_at": random_timestamp()}
        for line_id in range(2500)
    ]
    sales += [
        make_sale(3000 + n, 500 + n % 3, 20 * n, nmv=None, item=42) for n in range(12)
    ]
    sales += [make_sale(3100 + n, 600, 200 + 10 * n) for n in range(4)]
    sales += rng.choices(sales, k=100) + [make_sale(3200, 7, 40, item=3)] * 1200
    rng.shuffle(sales)

    changes = []
    for change_id in range(400):
        op, line_id = rng.choice("IUUD"), rng.choice(
            [rng.randrange(2700), rng.randrange(30), 3200]
        )
        after_image = (
            {"order_item_id": line_id} if op == "D" else make_order_line(line_id)
        )
        changes.append(make_change_record(change_id, op, after_image))
    changes += rng.choices(changes, k=40)
    rng.shuffle(changes)

    raw_lines = [HEADER, f" {HEADER}", "order_item_id", "order_item_ids|1"]
    raw_lines += [None, "", "  ", "\t", "|" * 6]
    edge_case_values = [
        "",
        " 7 ",
        "\t7",
        "7\n",
        "+7",
        "-0",
        "-",
        "007",
        "0" * 60 + "7",
        "7.",
        ".7",
        "7.5",
    ]
    edge_case_values += [
        "7.12345",
        "7,5",
        "1e3",
        "۷",
        str(2**31),
        str(-(2**63)),
        str(2**63),
        "9" * 5000,
    ]
    edge_case_values += [
        "9" * 14,
        "9" * 15,
        "20250230",
        "020250101",
        "00010101",
        "NULL",
        '"7"',
        "7|7",
    ]
    for value in edge_case_values:
        for index in range(7):
            fields = [
                str(rng.randrange(60)),
                "1",
                "2",
                "3",
                str(date_id_days_ago(index % 3)),
                "4.5",
                "4",
            ]
            raw_lines.append("|".join([*fields[:index], value, *fields[index + 1 :]]))

    costs = [None, Decimal(0), Decimal("0.25")]
    campaigns = [
        (n, "days", rng.choice([None, "A", "A", *keys]), costs[n % 3])
        for n in range(14)
    ]
    contacts = [
        (
            contact_id,
            maybe_replace(rng.randrange(13), None, 99),
            maybe_replace(rng.randrange(110), None, -(2**63), -(2**63), rate=0.15),
            maybe_replace(rng.random() < 0.3, None),
            maybe_replace(
                random_timestamp() - timedelta(days=maybe_replace(30, 0, rate=0.2)),
                None,
            ),
        )
        for contact_id in range(1200)
    ]
    return {
        "sales_order_item": sales,
        "dim_product": products,
        "dim_recency": list(zip((50, 40, 30, 20, 10), [None, "0", "3", "4", "5"])),
        "dim_frequency": list(zip((10, 20, 30, 40, 50), [None, "2", "3", "4", "4"])),
        "dim_monetary": list(zip((10, 20, 30, 40, 50), [None, "2", "3", "4", "5"])),
        "order_item_change": changes,
        "sales_extract_line": [
            (n, f"till_{n % 3}.txt", text) for n, text in enumerate(raw_lines)
        ],
        "campaign": campaigns,
        "campaign_contact": contacts + rng.choices(contacts, k=60),
    }
