"""Batch readers for the landed tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from dealtape.schemas import TABLE_SCHEMAS
from dealtape.sources.envelopes import as_envelopes, decode_delimited_envelope
from dealtape.storage import exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def feed_routes(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read each feed's path and output queue, or return None if the table doesn't exist."""
    table_exists = exists(spark, table_path(data_dir, "feed_routes"))
    return read_table(spark, data_dir, "feed_routes") if table_exists else None


def read_queue_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed queue messages as envelopes."""
    return as_envelopes(read_table(spark, data_dir, "queue_messages"))


def read_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed topic records and decode them into envelopes."""
    return decode_delimited_envelope(read_table(spark, data_dir, "topic_records"))
