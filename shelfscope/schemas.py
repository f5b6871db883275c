"""Declared schemas of the input tables. Reads use these, never inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()
AMOUNT = DecimalType(14, 3)
PRICE = DecimalType(17, 2)
VAT_RATE = DecimalType(5, 2)
LINE_SUM = DecimalType(28, 2)
LINE_VAT_SUM = DecimalType(30, 4)


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("code", StringType()),
    ("vat", VAT_RATE),
    ("country_code", StringType()),
    ("gtd_required", BooleanType()),
    ("deleted", BooleanType()),
    ("internal_type_id", IntegerType()),
    ("shelf_life", DoubleType()),
    ("shelf_life_unit", IntegerType()),
    ("package_price", PRICE),
    ("price_valid_until", TS),
    ("created_at", TS),
)

ORGANIZATIONS = _struct(
    ("organization_id", LongType()),
    ("kind", StringType()),
    ("title", StringType()),
    ("tax_number", StringType()),
    ("status", StringType()),
    ("created_at", TS),
)

STORE_ITEMS = _struct(
    ("item_id", LongType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("provider_id", LongType()),
    ("unit_id", IntegerType()),
    ("dimension_type", IntegerType()),
    ("weight", DoubleType()),
    ("is_active", BooleanType()),
    ("in_sellout", BooleanType()),
)

HUB_PRODUCTS = _struct(
    ("hub_product_id", LongType()),
    ("product_id", LongType()),
    ("provider_id", LongType()),
    ("is_active", BooleanType()),
    ("is_actual", BooleanType()),
    ("dimension_type", IntegerType()),
    ("unit_id", IntegerType()),
    ("weight", DoubleType()),
    ("correction_coef", DoubleType()),
)

STOCK_LOG = _struct(
    ("log_id", LongType()),
    ("item_id", LongType()),
    ("hub_product_id", LongType()),
    ("ts", TS),
    ("level", DoubleType()),
    ("type_id", IntegerType()),
)

SALE_PERIODS = _struct(("item_id", LongType()), ("start_ts", TS), ("end_ts", TS))

SALE_SAMPLES = _struct(
    ("item_id", LongType()), ("ts", TS), ("ab", BooleanType()), ("instant", BooleanType())
)

SUPPLY_LINE = _struct(
    ("line_id", LongType()),
    ("fact", DoubleType()),
    ("nominal", DoubleType()),
    ("package_count", DoubleType()),
    ("count_original", DoubleType()),
)

WEEKLY_METRICS = _struct(
    ("product_id", LongType()),
    ("week_start", DateType()),
    ("rpr", DoubleType()),
    ("pwo", DoubleType()),
    ("supply", ArrayType(SUPPLY_LINE, True)),
)

DELIVERY = _struct(("delivery_id", LongType()), ("status", StringType()))

SALES_ORDERS = _struct(
    ("order_id", LongType()),
    ("organization_id", LongType()),
    ("manager_id", LongType()),
    ("title", StringType()),
    ("comment", StringType()),
    ("status", StringType()),
    ("status_updated_at", TS),
    ("reserved_until", TS),
    ("created_at", TS),
    ("deliveries", ArrayType(DELIVERY, True)),
    ("document_ids", ArrayType(LongType(), True)),
    ("transaction_ids", ArrayType(LongType(), True)),
)

ORDER_ITEMS = _struct(
    ("item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("package_id", LongType()),
    ("amount", AMOUNT),
    ("price", PRICE),
    ("vat", VAT_RATE),
    ("sum", LINE_SUM),
    ("vat_sum", LINE_VAT_SUM),
    ("status", StringType()),
)

COMMAND_ITEM = _struct(
    ("item_id", LongType()),
    ("product_id", LongType()),
    ("amount", AMOUNT),
    ("price", PRICE),
    ("vat", VAT_RATE),
)

ORDER_COMMANDS = _struct(
    ("command_id", LongType()),
    ("order_id", LongType()),
    ("action", StringType()),
    ("ts", TS),
    ("received_at", TS),
    ("item", COMMAND_ITEM),
)

RAW_BATCH_FIELDS = (
    "product",
    "organization",
    "storage",
    "amount",
    "estimate_price",
    "product_created_at",
    "product_expired_at",
    "gtd_code",
    "status",
)
RAW_BATCHES = StructType(
    [StructField("batch_id", LongType(), True)]
    + [StructField(name, StringType(), True) for name in RAW_BATCH_FIELDS]
)

TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "organizations": ORGANIZATIONS,
    "store_items": STORE_ITEMS,
    "hub_products": HUB_PRODUCTS,
    "stock_log": STOCK_LOG,
    "sale_periods": SALE_PERIODS,
    "sale_samples": SALE_SAMPLES,
    "weekly_metrics": WEEKLY_METRICS,
    "sales_orders": SALES_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_commands": ORDER_COMMANDS,
    "raw_batches": RAW_BATCHES,
}
