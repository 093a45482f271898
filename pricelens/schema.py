"""Schemas of the raw source, the cleaned snapshots and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw price observations: every column is text exactly as captured.
RAW_COLUMNS = (
    "Date",
    "Product_Category",
    "Model_Name",
    "Platform",
    "Condition",
    "Sale_Event",
    "Stock_Status",
    "Launch_Price_USD",
    "Launch_Price_INR",
    "Current_Price_USD",
    "Current_Price_INR",
    "Discount_Pct",
    "Rating",
    "Reviews_Count",
)
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The six label columns that the cleaning step trims.
LABEL_COLUMNS = (
    "Product_Category",
    "Model_Name",
    "Platform",
    "Condition",
    "Sale_Event",
    "Stock_Status",
)

# Label written for rows outside any sale event.
NO_EVENT = "None"

PRICE = T.DecimalType(18, 2)
SNAP_DISCOUNT = T.DecimalType(12, 4)
FACT_DISCOUNT = T.DecimalType(10, 2)
RATING = T.DecimalType(4, 2)
MEAN2 = T.DecimalType(10, 2)
MEAN6 = T.DecimalType(18, 6)

# Cleaned, typed snapshots ("snap"): the shared input of every analysis.
SNAP_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("sale_event", T.StringType()),
        T.StructField("stock_status", T.StringType()),
        T.StructField("launch_price_usd", PRICE),
        T.StructField("launch_price_inr", PRICE),
        T.StructField("current_price_usd", PRICE),
        T.StructField("current_price_inr", PRICE),
        T.StructField("discount_pct", SNAP_DISCOUNT),
        T.StructField("rating", RATING),
        T.StructField("reviews_count", T.LongType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("quarter_number", T.IntegerType(), False),
        T.StructField("quarter_name", T.StringType(), False),
        T.StructField("month_number", T.IntegerType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("year_month", T.StringType(), False),
        T.StructField("year_month_number", T.IntegerType(), False),
        T.StructField("day_number", T.IntegerType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("day_of_week_number", T.IntegerType(), False),
        T.StructField("week_number", T.IntegerType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType(), False),
        T.StructField("product_category", T.StringType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("first_seen_date", T.DateType(), True),
        T.StructField("last_seen_date", T.DateType(), True),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)


def label_dimension_schema(key: str, name: str) -> T.StructType:
    """Schema of a label dimension: surrogate key, unique name, creation stamp."""
    return T.StructType(
        [
            T.StructField(key, T.LongType(), False),
            T.StructField(name, T.StringType(), False),
            T.StructField("created_at", T.TimestampType(), False),
        ]
    )


# The four label dimensions: dimension name -> (snap column, key column, name column).
LABEL_DIMENSIONS = {
    "dim_platform": ("platform", "platform_key", "platform_name"),
    "dim_condition": ("condition", "condition_key", "condition_name"),
    "dim_sale_event": ("sale_event", "sale_event_key", "sale_event_name"),
    "dim_stock_status": ("stock_status", "stock_status_key", "stock_status_name"),
}

DIMENSION_NAMES = (
    "dim_date",
    "dim_product",
    "dim_platform",
    "dim_condition",
    "dim_sale_event",
    "dim_stock_status",
)

DIMENSION_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    **{d: label_dimension_schema(k, n) for d, (_, k, n) in LABEL_DIMENSIONS.items()},
}

# Longest label a dimension name may hold; model names may hold 200 characters.
MAX_LABEL_LENGTH = 100
MAX_MODEL_NAME_LENGTH = 200

FACT_COLUMNS = (
    "date_key",
    "product_key",
    "platform_key",
    "condition_key",
    "sale_event_key",
    "stock_status_key",
    "product_age_month",
    "launch_price_usd",
    "launch_price_inr",
    "current_price_usd",
    "current_price_inr",
    "discount_pct",
    "rating",
    "reviews_count",
)
