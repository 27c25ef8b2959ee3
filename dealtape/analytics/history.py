"""Search, migrate and expire stored history. The input stores are never modified."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.operators.frames import skew_safe_join, union_all
from dealtape.operators.normalize import normalize
from dealtape.operators.search_text import iter_search_blocks
from dealtape.options import select_stages
from dealtape.schemas import FIX, FIX_STREAM, TRADE_STREAM, XML
from dealtape.sinks.base import FolderSink, derive_load_name
from dealtape.sinks.outputs import Outputs
from dealtape.sinks.tables import TABLE_COLUMNS, table_sink
from dealtape.sources.envelopes import as_envelopes
from dealtape.sources.history import History, parse_line_records
from dealtape.sources.stores import (
    filter_archive_entries,
    split_xml_form,
    with_entry_ids,
    with_line_ids,
)
from dealtape.storage import materialize, stored, write_table

MIGRATED_FEED = "migrated"

_ID_COLUMNS = ["stream", "id"]


def search_history(history: History, searches: DataFrame) -> DataFrame:
    """Return each search's `hits` per stream and id, joined to every original with that id.

    An id with no originals yields one row with null file columns. A search that is not `valid` or
    has no matches yields one row with `total_hits` 0. Hits are aggregated before the join to the
    originals, which is an inner join so that Spark can split it on an id skewed by many copies.
    """
    blocks = list(iter_search_blocks(searches))
    matches = union_all(
        *(block.matches(block.with_hits(history.documents)) for block, _ in blocks)
    )
    hit_counts = materialize(
        matches.groupBy("search_id", *_ID_COLUMNS).agg(F.count("*").alias("hits")),
        "hits",
    )

    originals = history.originals.select(*_ID_COLUMNS, "file_path", "file_text").filter(
        F.isnotnull("id")
    )
    missing = skew_safe_join(
        hit_counts, originals.select(*_ID_COLUMNS).distinct(), _ID_COLUMNS, "left_anti"
    )
    totals = (
        union_all(*(errors for _, errors in blocks), hit_counts)
        .groupBy("search_id")
        .agg(
            F.expr("count(error) = 0 AS valid"),
            F.expr("coalesce(sum(hits), 0) AS total_hits"),
        )
    )
    totals = materialize(totals, "totals")
    return union_all(
        hit_counts.join(totals, "search_id").join(originals, _ID_COLUMNS),
        missing.join(totals, "search_id"),
        totals.filter("total_hits = 0"),
    ).select(
        "search_id",
        "valid",
        "total_hits",
        *_ID_COLUMNS,
        "hits",
        "file_path",
        "file_text",
    )


def _rebuild_records(entries: DataFrame) -> DataFrame:
    """Convert archive entries to records. Only FIX is revalidated; trades passed at ingestion."""
    null_string = F.lit(None).cast("string")
    envelopes = split_xml_form(entries).select(
        "file_path",
        F.col("modified_ts").alias("ingest_ts"),
        F.col("id").alias("guid"),
        F.when(F.col("stream") == FIX_STREAM, FIX).otherwise(XML).alias("payload_type"),
        F.nullif("payload", F.lit("")).cast("binary").alias("raw_message"),
        *(
            null_string.alias(name)
            for name in ("filename", "effective_date", "termination_date")
        ),
        (F.col("xml_form") != "").alias("has_form"),
    )
    records = normalize(as_envelopes(envelopes), convert=())
    return records.withColumn(
        "content_type", F.expr("if(has_form, 'RAW', content_type)")
    )


def migrate_history(lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Migrate legacy records to the tables and indexes under `root` and return the migrated rows.

    Valid lines are loaded as is, and ids with no valid line are rebuilt from the archive. Rejected
    records are logged under `unmigrated`. The load name is derived from the content, so rerunning
    the migration on the same stores is idempotent.
    """
    line_records = parse_line_records(lines).withColumn(
        "reason", F.expr("if(sound, NULL, 'shifted_line')")
    )
    valid_ids = line_records.filter("sound").select(*_ID_COLUMNS).distinct()
    rebuilt = _rebuild_records(
        skew_safe_join(
            filter_archive_entries(files), valid_ids, _ID_COLUMNS, "left_anti"
        )
    )
    fields = dict.fromkeys(name for names in TABLE_COLUMNS.values() for name in names)
    records = union_all(line_records, rebuilt).selectExpr(
        f"'{MIGRATED_FEED}' AS feed",
        "shard",
        "line_id AS delivery_id",
        "ingest_ts",
        "file_path",
        "reason",
        "if(reason IS NULL, stream, NULL) AS stream",
        *fields,
        "effective_date",
        "termination_date",
    )

    spark = lines.sparkSession
    options = select_stages("tables", "index")
    table_sinks = [
        table_sink(root, stream, options) for stream in (FIX_STREAM, TRADE_STREAM)
    ]
    table_sinks = [
        replace(sink, schema=f"{sink.schema}, file_path string") for sink in table_sinks
    ]
    reject_sink = FolderSink(
        f"{root}/unmigrated",
        "line_id bigint, file_path string, reason string",
        lambda df: df.filter(F.isnotnull("reason")).withColumnRenamed(
            "delivery_id", "line_id"
        ),
    )
    outputs = Outputs(
        spark, root, options, replaced={"tables": table_sinks, "rejects": [reject_sink]}
    )
    with stored(records, "records") as staged_records:
        (load_name,) = staged_records.agg(
            derive_load_name(MIGRATED_FEED, "delivery_id", "file_path", "id")
        ).first()
        outputs.deliver(staged_records, F.lit(load_name))
    table_rows = union_all(*(sink.read(spark) for sink in table_sinks))
    return table_rows.filter(F.col("feed") == MIGRATED_FEED).withColumnRenamed(
        "delivery_id", "line_id"
    )


def _count_lines_and_files(
    lines: DataFrame, files: DataFrame, suffix: str
) -> DataFrame:
    return union_all(
        with_line_ids(lines).select(*_ID_COLUMNS, F.lit(1).alias(f"lines_{suffix}")),
        with_entry_ids(files).select(
            *_ID_COLUMNS, "modified_ts", F.lit(1).alias(f"files_{suffix}")
        ),
    ).filter(F.isnotnull("stream"))


def expire_history(
    lines: DataFrame, files: DataFrame, requests: DataFrame, cutoff: datetime, root: str
) -> DataFrame:
    """Copy both stores to a new `root`, excluding ids last archived before `cutoff`.

    Ids in `requests` are on hold and retained, as are never-archived ids, which have no date to
    expire by. Excluded rows are logged under `removed`. Returns the status and row counts per id.
    """
    held_ids = requests.selectExpr(
        "stream_name AS stream", "doc_id AS id", "true AS is_held"
    )
    status = (
        F.when(F.isnull("last_archived"), "undated")
        .when(
            F.expr(f"last_archived >= TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'"),
            "current",
        )
        .when(F.col("is_held"), "held")
        .otherwise("expired")
    )
    id_summary = (
        union_all(_count_lines_and_files(lines, files, "before"), held_ids)
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.max("modified_ts").alias("last_archived"),
            F.bool_or("is_held").alias("is_held"),
            *(F.count(name).alias(name) for name in ("lines_before", "files_before")),
        )
        .filter("lines_before + files_before > 0")
    )
    id_summary = materialize(id_summary.withColumn("status", status), "statuses")
    expired_ids = id_summary.filter("status = 'expired'").select(*_ID_COLUMNS)

    def write_retained(
        source_df: DataFrame, keyed_df: DataFrame, table_name: str
    ) -> DataFrame:
        retained_df = keyed_df.join(expired_ids, _ID_COLUMNS, "left_anti").select(
            source_df.columns
        )
        return write_table(retained_df, f"{root}/{table_name}.parquet")

    keyed_lines = with_line_ids(lines)
    keyed_files = with_entry_ids(files)
    retained_lines = write_retained(lines, keyed_lines, "table_lines")
    retained_files = write_retained(files, keyed_files, "archive_files")
    audit_rows = union_all(
        keyed_lines.select(*_ID_COLUMNS, "line_id", "file_name"),
        keyed_files.select(*_ID_COLUMNS, "file_path", "modified_ts"),
    )
    audit_rows.join(expired_ids, _ID_COLUMNS, "left_semi").write.parquet(
        f"{root}/removed"
    )

    retained_counts = _count_lines_and_files(retained_lines, retained_files, "kept")
    return (
        union_all(id_summary, retained_counts)
        .groupBy(*_ID_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in ("last_archived", "status")),
            *(F.count(name).alias(name) for name in ("lines_kept", "files_kept")),
            F.expr("sum(lines_before) - count(lines_kept) AS lines_removed"),
            F.expr("sum(files_before) - count(files_kept) AS files_removed"),
        )
    )
