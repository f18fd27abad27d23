"""Declared schemas of the raw feed, the stop/route model and the side tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)

RAW_FEED = StructType([
    StructField("source_row_number", LongType()),
    StructField("durak_id", StringType()),
    StructField("durak_adi", StringType()),
    StructField("enlem", StringType()),
    StructField("boylam", StringType()),
    StructField("duraktan_gecen_hatlar", StringType()),
])

# The five text columns of the raw feed, in export order.
RAW_TEXT_COLUMNS = ["durak_id", "durak_adi", "enlem", "boylam", "duraktan_gecen_hatlar"]

STOPS = StructType([
    StructField("stop_id", LongType()),
    StructField("stop_name", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("has_valid_coordinate", IntegerType()),
])

ROUTES = StructType([StructField("route_number", StringType())])

STOP_ROUTES = StructType([
    StructField("stop_id", LongType()),
    StructField("route_number", StringType()),
])

DATA_QUALITY_ISSUES = StructType([
    StructField("id", LongType()),
    StructField("issue_type", StringType()),
    StructField("stop_id", LongType()),
    StructField("field_name", StringType()),
    StructField("raw_value", StringType()),
    StructField("description", StringType()),
    StructField("source_row_number", LongType()),
])

REJECTED_ROWS = StructType([
    StructField("source_row_number", LongType()),
    StructField("DURAK_ID", StringType()),
    StructField("DURAK_ADI", StringType()),
    StructField("ENLEM", StringType()),
    StructField("BOYLAM", StringType()),
    StructField("DURAKTAN_GECEN_HATLAR", StringType()),
    StructField("rejection_reason", StringType()),
])

MODEL_TABLES = {
    "stops": STOPS,
    "routes": ROUTES,
    "stop_routes": STOP_ROUTES,
    "data_quality_issues": DATA_QUALITY_ISSUES,
    "rejected_rows": REJECTED_ROWS,
}

ARRIVAL_CAPTURES = StructType([
    StructField("capture_id", LongType()),
    StructField("durak_id", StringType()),
    StructField("timestamp_utc", TimestampType()),
    StructField("http_status_code", IntegerType()),
    StructField("response_time_ms", DoubleType()),
    StructField("body", StringType()),
    StructField("transport_error", StringType()),
])

PROBE_RECORD = StructType([
    StructField("capture_id", LongType()),
    StructField("durak_id", StringType()),
    StructField("timestamp_utc", TimestampType()),
    StructField("http_status_code", IntegerType()),
    StructField("response_time_ms", DoubleType()),
    StructField("response_shape", StringType()),
    StructField("field_names", ArrayType(StringType())),
    StructField("field_types", MapType(StringType(), StringType())),
    StructField("error_type", StringType()),
    StructField("error_message", StringType()),
    StructField("raw_snippet", StringType()),
])

RUN_STAGES = StructType([
    StructField("run_id", LongType()),
    StructField("harness", StringType()),
    StructField("input_file", StringType()),
    StructField("stage_no", IntegerType()),
    StructField("stage_name", StringType()),
    StructField("status", StringType()),
    StructField("started_at", TimestampType()),
    StructField("duration_seconds", DoubleType()),
])

RUN_METRICS = StructType([
    StructField("run_id", LongType()),
    StructField("metric", StringType()),
    StructField("value", LongType()),
])

CHECK_RESULT = StructType([
    StructField("check_name", StringType()),
    StructField("violations", LongType()),
    StructField("severity", StringType()),
])
