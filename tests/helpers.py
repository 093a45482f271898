"""Small raw snapshot tables built inside tests."""

from __future__ import annotations

from pricelens.schema import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows: list[dict]):
    """A raw (all-text) snapshot DataFrame; missing columns are NULL."""
    data = [tuple(None if r.get(c) is None else str(r[c]) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def obs(date, category, model, platform, condition, event, stock, launch, current, discount, **extra):
    row = {
        "Date": date,
        "Product_Category": category,
        "Model_Name": model,
        "Platform": platform,
        "Condition": condition,
        "Sale_Event": event,
        "Stock_Status": stock,
        "Launch_Price_USD": launch,
        "Current_Price_USD": current,
        "Discount_Pct": discount,
    }
    row.update(extra)
    return row


# Seven observations with worked answers; products, platforms and events are
# made up for the test.
GOLDEN = [
    obs("2024-01-31", "Phone", "P1", "Shopwell", "New", "None", "In Stock", 1000, 950, 5),
    obs("2024-02-01", "Phone", "P1", "Shopwell", "New", "None", "In Stock", 1000, 900, 10),
    obs("2024-02-01", "Phone", "P1", "Shopwell", "New", "None", "In Stock", 1000, 880, 12),
    obs("2024-02-20", "Phone", "P1", "Shopwell", "New", "Sale A", "Out of Stock", 1000, 750, 25),
    obs("2024-02-20", "Phone", "P1", "Cartly", "New", "Sale A", "Low Stock", 1000, 850, 15),
    obs("2024-08-01", "Phone", "P1", "Cartly", "New", "None", "In Stock", 1000, 800, 20),
    obs("2024-02-29", "Laptop", "N1", "Shopwell", "Used", "None", "In Stock", 2000, 1900, 5),
]
