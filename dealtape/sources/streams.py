"""Streaming readers for landed message files and live Kafka topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.options import Pace
from dealtape.schemas import TABLE_SCHEMAS
from dealtape.session import SPLIT_SIZE_KEY, read_with_settings, get_size_setting
from dealtape.storage import is_file

_BYTES_PER_CORE = 128 << 20


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    limits: Pace = Pace(),
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder of incoming files, or a single file, as a stream."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express the file name as a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).format(file_format)
    if limits.files_per_batch:
        return reader.option("maxFilesPerTrigger", limits.files_per_batch).load(path)
    max_bytes = (
        limits.bytes_per_batch
        or _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return reader.option("maxBytesPerTrigger", max_bytes).load(path)


def read_in_small_splits(
    spark: SparkSession, path: str, schema: str, limits: Pace = Pace()
) -> DataFrame:
    """Like `read_file_stream`, but cap splits at `limits.bytes_per_task` and select `_metadata`."""
    max_split_bytes = min(
        limits.bytes_per_task, get_size_setting(spark, SPLIT_SIZE_KEY)
    )
    return read_with_settings(
        spark,
        {SPLIT_SIZE_KEY: str(max_split_bytes)},
        lambda session: read_file_stream(session, path, schema, limits).select(
            "*", "_metadata"
        ),
    )


def read_queue(spark: SparkSession, path: str, limits: Pace = Pace()) -> DataFrame:
    """Stream queue messages that a broker bridge has landed as files."""
    return read_file_stream(spark, path, TABLE_SCHEMAS["queue_messages"], limits)


def read_topic(spark: SparkSession, path: str, limits: Pace = Pace()) -> DataFrame:
    """Stream topic records that were landed as files."""
    return read_file_stream(spark, path, TABLE_SCHEMAS["topic_records"], limits)


def build_kafka_source_options(
    servers: str,
    topic: str,
    limits: Pace = Pace(),
    settings: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build options that start at the earliest offset, or from the checkpoint on restart."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(limits.records_per_batch),
        **{f"kafka.{name}": value for name, value in (settings or {}).items()},
    }


def kafka_rows_to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the `topic_records` schema."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    return kafka_df.select(
        F.col("offset").alias("seq"),
        F.col("partition").alias("shard"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias(
            "ingest_ts"
        ),
        F.col("value").alias("record_value"),
    )


def read_kafka_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream topic records from Kafka. Requires Spark's Kafka connector on the classpath."""
    return kafka_rows_to_topic_records(
        spark.readStream.format("kafka").options(**options).load()
    )
