"""Explicit schemas of the raw input tables and their readers.

Reading with a declared schema (never inference) keeps types stable across
files and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

STOCK_COUNTS = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("counted_at", T.TimestampNTZType()),
    T.StructField("units_on_hand", T.IntegerType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("service_level", T.DoubleType()),
    T.StructField("expiry_date", T.TimestampNTZType()),
])

DISCOUNT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("note", T.StringType()),
])

CUSTOMER_CONTACTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("consent", T.BooleanType()),
    T.StructField("source", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("discount_percent", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("target_group", T.StringType()),
    T.StructField("target_stock_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("audience", T.ArrayType(T.LongType())),
])

UPLOAD_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

UPLOAD_ROWS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

ASSISTANT_QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "retail_lines": RETAIL_LINES,
    "stock_counts": STOCK_COUNTS,
    "discount_requests": DISCOUNT_REQUESTS,
    "customer_contacts": CUSTOMER_CONTACTS,
    "campaigns": CAMPAIGNS,
    "upload_sessions": UPLOAD_SESSIONS,
    "upload_rows": UPLOAD_ROWS,
    "assistant_questions": ASSISTANT_QUESTIONS,
}

# Header of the raw order-line CSV export and its column names in the tables.
RAW_CSV_COLUMNS = {
    "Invoice": "invoice", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_date", "Price": "price",
    "Customer ID": "customer_id", "Country": "country",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the raw order-line CSV export (header row, original column names).

    The customer number arrives as a float text (`13085.0`) when the column
    has gaps, so it is read as double and cast to a whole number.
    """
    csv_schema = T.StructType([
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer ID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ])
    raw = (spark.read.schema(csv_schema).option("header", True)
           .option("encoding", encoding).option("mode", "PERMISSIVE").csv(path))
    renamed = raw.withColumnsRenamed(RAW_CSV_COLUMNS)
    return renamed.withColumn("customer_id", renamed["customer_id"].cast("long"))
