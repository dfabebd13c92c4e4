"""Fare quotes for requests as they arrive, with Structured Streaming.

Requests are joined to the stored route table (a static table), priced by a
saved fare model and written to a file sink whose commits and checkpoint make
each micro-batch exactly-once. A request delivered twice is quoted once:
request ids are deduplicated with streaming state. There is no watermark, so a
request arriving days late is still quoted; the state therefore holds one
entry per request id (use the RocksDB state store for large volumes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterline.models import fare
from meterline.operators import quotes
from meterline.session import use_wall_clock

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("vendor_name", T.StringType(), True),
        T.StructField("rate_code_name", T.StringType(), True),
    ]
)


def read_request_stream(spark: SparkSession, requests_root: str, max_files: int = 1000) -> DataFrame:
    """New request files as a stream with the declared request schema."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(requests_root)


def stream_quotes(
    spark: SparkSession,
    requests_root: str,
    routes_path: str,
    model_root: str,
    quotes_path: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start quoting new request files; runs until caught up.

    Quotes and rejections land together in `quotes_path` (Parquet), one row per
    request id over the whole stream, across stops and restarts.
    """
    use_wall_clock(spark)
    _, model = fare.load_saved_model(model_root)
    routes = spark.read.parquet(routes_path)
    incoming = read_request_stream(spark, requests_root).dropDuplicates(["request_id"])
    quoted = quotes.quote_with_model(incoming, routes, model, dedup=False)
    return (
        quoted.writeStream.format("parquet")
        .option("path", quotes_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
