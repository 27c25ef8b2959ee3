"""Jobs that run a single ingestion stage so that its records can be inspected or reused."""

from pyspark.sql import DataFrame, SparkSession

from dealtape.loads import load_batch
from dealtape.operators import documents, normalize
from dealtape.options import select_stages
from dealtape.schemas import DELIVERY_KEY, FIX, FIX_STREAM, STV, TRADE_STREAM, XML
from dealtape.sinks.outputs import Outputs
from dealtape.sources.envelopes import union_feeds
from dealtape.sources.tables import read_queue_envelopes, read_topic_envelopes
from dealtape.storage import new_temp_path


def route_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and target stream or reject reason of each queue and topic delivery."""
    envelopes = union_feeds(
        read_queue_envelopes(spark, data_dir), read_topic_envelopes(spark, data_dir)
    )
    return normalize.normalize(envelopes, convert=()).select(
        *DELIVERY_KEY, "id", "compressed", "payload_format", "stream", "reason"
    )


def normalize_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each queued FIX message into a record with indexed tags, XML and payload."""
    return normalize.normalize_fix(read_queue_envelopes(spark, data_dir)).drop(
        "shard", "stream"
    )


def normalize_stv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each queued STV message into a trade record with XML, payload and dates."""
    return normalize.normalize_stv(read_queue_envelopes(spark, data_dir)).drop(
        "shard", "stream"
    )


def normalize_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each queued XML message into a trade record, leaving the payload unparsed."""
    return normalize.normalize_xml(read_queue_envelopes(spark, data_dir)).drop(
        "shard", "stream"
    )


def _load_records(spark: SparkSession, data_dir: str, *formats: str) -> DataFrame:
    envelopes = normalize.filter_by_format(
        read_queue_envelopes(spark, data_dir), *formats
    )
    return normalize.normalize(envelopes, convert=())


def fix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIX index documents, with one column per field."""
    return documents.fix_documents(_load_records(spark, data_dir, FIX)).drop("shard")


def trade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade index documents, with one column per field."""
    return documents.trade_documents(_load_records(spark, data_dir, STV, XML)).drop(
        "shard"
    )


def _load_tables(
    spark: SparkSession, data_dir: str, output: str | None, *formats: str, **options
) -> Outputs:
    root = output or new_temp_path(spark, "tables")
    outputs = Outputs(spark, root, select_stages("tables", **options))
    load_batch(
        normalize.filter_by_format(read_queue_envelopes(spark, data_dir), *formats),
        outputs,
    )
    return outputs


def write_fix_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the FIX table as rolling comma-delimited files, and read their lines back."""
    outputs = _load_tables(
        spark, data_dir, output, FIX, name="fix", table_format="text"
    )
    return outputs.tables[FIX_STREAM].read(spark).selectExpr("value AS line")


def write_trade_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trade table as rolling comma-delimited files, and read their lines back."""
    outputs = _load_tables(
        spark, data_dir, output, STV, XML, name="trades", table_format="text"
    )
    return outputs.tables[TRADE_STREAM].read(spark).selectExpr("value AS line")


def register_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both tables, register them as `fix_table` and `trade_table`, and return their union."""
    _load_tables(spark, data_dir, output, FIX, STV, XML).register_tables()
    return spark.sql("""
        SELECT delivery_id, stream, id, tag49 AS origin, sending_time, transact_time, trade_date
        FROM fix_table
        UNION ALL
        SELECT delivery_id, stream, id, source_id, NULL, NULL, NULL
        FROM trade_table
        """)
