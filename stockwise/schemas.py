"""Declared schemas of the star schema and its side tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

PARTS = StructType(
    [
        StructField("part_id", LongType(), False),
        StructField("part_code", StringType(), False),
        StructField("description", StringType(), True),
        StructField("category", StringType(), True),
        StructField("supplier", StringType(), True),
        StructField("unit_cost", MONEY, True),
        StructField("lead_time_days", IntegerType(), True),
        StructField("active", BooleanType(), False),
    ]
)

SALES = StructType(
    [
        StructField("sale_id", LongType(), False),
        StructField("part_id", LongType(), False),
        StructField("sale_date", DateType(), False),
        StructField("quantity", MONEY, False),
        StructField("unit_price", MONEY, False),
        StructField("line_total", MONEY, False),
        StructField("order_ref", StringType(), True),
        StructField("batch_id", LongType(), False),
        StructField("line_no", IntegerType(), False),
    ]
)

QUARANTINE = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("codigo_peca", StringType(), True),
        StructField("data", StringType(), True),
        StructField("quantidade", StringType(), True),
        StructField("valor_unit", StringType(), True),
        StructField("num_os", StringType(), True),
        StructField("reason", StringType(), False),
    ]
)

POLICY = StructType(
    [
        StructField("part_id", LongType(), False),
        StructField("total_quantity", TOTAL, True),
        StructField("total_value", TOTAL, True),
        StructField("cumulative_pct", DecimalType(5, 2), True),
        StructField("abc_class", StringType(), True),
        StructField("daily_mean", DecimalType(12, 4), True),
        StructField("daily_stddev", DecimalType(12, 4), True),
        StructField("safety_stock", MONEY, True),
        StructField("reorder_point", MONEY, True),
        StructField("updated_at", TimestampNTZType(), True),
    ]
)

SALES_COLUMNS = [f.name for f in SALES.fields]
PARTS_COLUMNS = [f.name for f in PARTS.fields]
POLICY_COLUMNS = [f.name for f in POLICY.fields]
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]
