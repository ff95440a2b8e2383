"""Declared schemas of the tables this library reads and writes."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRODUCT_TOTAL = T.DecimalType(28, 2)
GRAND_TOTAL = T.DecimalType(38, 2)

PURCHASES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", MONEY),
    T.StructField("revenue", MONEY),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STAT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

GEN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MODEL_OUTPUTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("completions", T.ArrayType(T.StringType())),
    T.StructField("finished_at", T.TimestampType()),
])

MODEL_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("next_word", T.StringType()),
    T.StructField("times", T.LongType()),
])

PRODUCT_STATS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("total_revenue", PRODUCT_TOTAL),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("avg_quantity", T.DoubleType()),
])

ANALYSIS = T.StructType(PRODUCT_STATS.fields + [
    T.StructField("category", T.StringType()),
    T.StructField("recommendation", T.StringType()),
])

SUMMARY = T.StructType([
    T.StructField("total_products", T.LongType()),
    T.StructField("total_revenue", GRAND_TOTAL),
    T.StructField("avg_revenue_per_product", GRAND_TOTAL),
    T.StructField("category_distribution", T.MapType(T.StringType(), T.LongType())),
])

REPORT = T.StructType([
    T.StructField("summary", SUMMARY),
    T.StructField("best_performer", ANALYSIS),
])

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("response", T.StringType()),
])

RESUMED_RESPONSES = T.StructType(
    RESPONSES.fields[:1] + [T.StructField("source", T.StringType())] + RESPONSES.fields[1:])


def with_key_type(schema: T.StructType, key_type: T.DataType) -> T.StructType:
    """Copy of a statistics schema whose `product` column has another type."""
    return T.StructType([
        T.StructField(f.name, key_type if f.name == "product" else f.dataType, f.nullable)
        for f in schema.fields
    ])
