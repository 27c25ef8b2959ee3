"""Jobs that query and maintain the legacy text tables and file archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealtape.analytics import archive, history
from dealtape.analytics.sketches import ArchiveBloomFilter
from dealtape.functions.fix import INDEXED_COLUMNS
from dealtape.sources.history import read_legacy_stores
from dealtape.sources.stores import (
    filter_archive_entries,
    stored_fix_table,
    stored_trade_table,
)
from dealtape.sources.tables import read_table
from dealtape.storage import new_temp_path

RETENTION_CUTOFF = datetime(2024, 1, 8)


def register_stored_fix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the FIX text table as the typed view `stored_fix`, flagging misaligned rows."""
    temporal_columns = ("sending_time", "transact_time", "trade_date")
    table = stored_fix_table(read_table(spark, data_dir, "table_lines")).select(
        "line_id",
        "sound",
        "id",
        "tag35",
        "tag49",
        *temporal_columns,
        "tag600",
        "tag609",
        "raw"
    )
    table.createOrReplaceTempView("stored_fix")
    return spark.table("stored_fix")


def query_stored_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trade text table as `stored_trades` and count by source and content type.

    Rows with misaligned columns are quarantined in the view `stored_trades_unsound`.
    """
    table = stored_trade_table(read_table(spark, data_dir, "table_lines"))
    table.filter("sound").drop("sound", "line_text").createOrReplaceTempView(
        "stored_trades"
    )
    malformed_rows = table.filter("NOT sound").select(
        "line_id", "file_name", "line_text"
    )
    malformed_rows.createOrReplaceTempView("stored_trades_unsound")
    return spark.sql("""
        SELECT source_id, content_type, count(*) AS records, count(DISTINCT trade_id) AS trades,
               count(raw) AS with_payload
        FROM stored_trades
        GROUP BY source_id, content_type
        """)


def fetch_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived copies of the ids requested by audit cases, and report missing ids."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return archive.fetch_originals(
        requests, read_table(spark, data_dir, "archive_files")
    )


def compact_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the file-per-message archive into a table with separate XML and payload columns."""
    files = read_table(spark, data_dir, "archive_files")
    return archive.compact_archive(files, output or new_temp_path(spark, "compacted"))


def reconcile_tables_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are missing or duplicated in either the text tables or the archive."""
    lines = read_table(spark, data_dir, "table_lines")
    files = read_table(spark, data_dir, "archive_files")
    return archive.reconcile_tables_with_archive(lines, files)


def migrate_stored_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate text tables to current tables and indexes, restoring missing ids from the archive."""
    root = output or new_temp_path(spark, "migrated")
    migrated = history.migrate_history(*read_legacy_stores(spark, data_dir), root)
    trade_columns = ("source_id", "content_type", "trade_id")
    return migrated.select(
        "line_id", "file_path", "stream", "id", *INDEXED_COLUMNS, *trade_columns
    )


def expire_stored_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Copy the tables and archive, dropping expired ids unless they are under an audit hold."""
    requests = read_table(spark, data_dir, "fetch_requests")
    root = output or new_temp_path(spark, "retained")
    return history.expire_history(
        *read_legacy_stores(spark, data_dir), requests, cutoff, root
    )


def approx_archive_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the archive and use it to check which requested ids may exist."""
    files = read_table(spark, data_dir, "archive_files")
    bloom_filter = ArchiveBloomFilter(
        spark, output or new_temp_path(spark, "archive-filter")
    )
    bloom_filter.build(filter_archive_entries(files), capacity=files.count())
    return bloom_filter.ask(read_table(spark, data_dir, "fetch_requests"))
