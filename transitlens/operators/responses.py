"""Profiling of captured arrivals-service responses: JSON shape, errors, snippet, field names and types.

Strict JSON validity (RFC 8259: no NaN, no trailing text) and the lexical int/float distinction of a field
cannot be read from Spark's variant parser, so one Arrow-batched pandas UDF parses each body with Python's
json module and returns only the shape, the key list and the type names. Everything else (transport
errors, messages, snippets, the per-shape summary) is native Spark.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from transitlens import config as C
from transitlens.functions import json_profile

cloudpickle.register_pickle_by_value(json_profile)

_PROFILE = StructType([
    StructField("valid", BooleanType()),
    StructField("shape", StringType()),
    StructField("names", ArrayType(StringType())),
    StructField("types", ArrayType(StringType())),
])


_profile = pandas_udf(json_profile.profile_bodies, _PROFILE)


def probe_records(captures: DataFrame) -> DataFrame:
    """One probe record per capture: copied request fields, shape, field names and types, error, snippet."""
    p = captures.withColumn("_p", F.when(F.col("transport_error").isNull() & F.col("body").isNotNull(), _profile(F.col("body"))))
    transport = F.col("transport_error").isNotNull()
    invalid = ~transport & (F.col("_p.valid") == F.lit(False))
    valid = ~transport & (F.col("_p.valid") == F.lit(True))
    message = (
        F.when(transport & (F.col("transport_error") == "Timeout"), F.lit(C.MSG_TIMEOUT))
        .when(transport & (F.col("transport_error") == "ConnectionError"), F.lit(C.MSG_CONNECTION))
        .when(invalid, F.lit(C.MSG_JSON_DECODE))
    )
    return p.select(
        "capture_id", "durak_id", "timestamp_utc", "http_status_code", "response_time_ms",
        F.when(~transport, F.col("_p.shape")).alias("response_shape"),
        F.when(valid, F.col("_p.names")).alias("field_names"),
        F.when(valid & F.col("_p.names").isNotNull(), F.map_from_arrays(F.col("_p.names"), F.col("_p.types")))
        .alias("field_types"),
        F.when(transport, F.col("transport_error")).when(invalid, F.lit("JSONDecodeError")).alias("error_type"),
        message.alias("error_message"),
        F.when(invalid, F.substring("body", 1, 200)).when(valid, F.substring("body", 1, 300)).alias("raw_snippet"),
    )


def response_shapes(captures: DataFrame) -> DataFrame:
    return probe_records(captures).select("capture_id", "response_shape", "error_type", "error_message", "raw_snippet")


def response_fields(captures: DataFrame) -> DataFrame:
    return probe_records(captures).select("capture_id", "field_names", "field_types")


def response_shape_summary(captures: DataFrame) -> DataFrame:
    """Per (shape, error type): distinct captures, distinct trimmed stops asked, mean latency.

    Repeated deliveries are exact copies, so one row per capture_id is kept before profiling.
    """
    from transitlens.functions import trim_ws
    once = captures.dropDuplicates(["capture_id"])
    profiled = probe_records(once).select(
        "capture_id", "response_shape", "error_type", trim_ws(F.col("durak_id")).alias("stop"), "response_time_ms"
    )
    return profiled.groupBy("response_shape", "error_type").agg(
        F.count_distinct("capture_id").cast("long").alias("captures"),
        F.count_distinct("stop").cast("long").alias("distinct_stops"),
        F.avg("response_time_ms").alias("mean_response_time_ms"),
    ).orderBy("response_shape", "error_type")


def capture_latency_by_stop(captures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stop asked (trimmed ID): captures, failed captures, failure rate and latency figures.

    Repeated deliveries count once. A capture failed when no response came or its status is 400 or more.
    Latency figures are over responses with a time: mean and maximum exactly, median and 95th percentile
    with Spark's approximate percentile (relative rank error about 1/`accuracy`), whose partial summaries
    merge map-side, so a stop asked in a large share of all requests costs no more than any other.
    """
    from transitlens.functions import trim_ws
    once = captures.dropDuplicates(["capture_id"])
    failed = F.col("transport_error").isNotNull() | F.col("http_status_code").isNull() | (
        F.col("http_status_code") >= 400)
    ms = F.col("response_time_ms")
    return (
        once.groupBy(trim_ws(F.col("durak_id")).alias("stop"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("captures"),
            F.count_if(failed).cast("long").alias("failed_captures"),
            F.avg(ms).alias("mean_response_time_ms"),
            F.max(ms).alias("max_response_time_ms"),
            F.percentile_approx(ms, 0.5, accuracy).alias("median_response_time_ms"),
            F.percentile_approx(ms, 0.95, accuracy).alias("p95_response_time_ms"),
        )
        .withColumn("failure_rate", F.col("failed_captures") / F.col("captures"))
        .select("stop", "captures", "failed_captures", "failure_rate", "mean_response_time_ms",
                "max_response_time_ms", "median_response_time_ms", "p95_response_time_ms")
        .orderBy(F.col("captures").desc(), "stop")
    )
