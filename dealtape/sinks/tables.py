"""Sinks for the FIX and trade tables, as Parquet or as delimited text for external SQL tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.fix import INDEXED_COLUMNS
from dealtape.functions.text import replace_each
from dealtape.operators.frames import skew_safe_join, union_all
from dealtape.options import IngestOptions
from dealtape.schemas import (
    DELIVERY_KEY,
    FIX_STREAM,
    PROVENANCE_SCHEMA,
    TABLE_FOLDERS,
    TRADE_STREAM,
)
from dealtape.session import ADVISORY_PARTITION_SIZE_KEY, get_size_setting
from dealtape.sinks.base import LOAD_COLUMN, FolderSink, string_schema
from dealtape.storage import materialize

TABLE_COLUMNS = {
    FIX_STREAM: ("id", *INDEXED_COLUMNS),
    TRADE_STREAM: ("id", "source_id", "content_type", "trade_id"),
}

# Approximate shuffle overhead per line, from its join key and its trace row.
_LINE_OVERHEAD_BYTES = 128


def inline_raw(payload: Column | str) -> Column:
    """Strip commas and line breaks from the payload, as they would corrupt a delimited line."""
    return replace_each(payload, {",": "", "\r": "", "\n": ""})


def file_rolling_options(options: IngestOptions) -> dict[str, int]:
    """Return the writer option that rolls to a new file after `records_per_file` records."""
    return {"maxRecordsPerFile": options.records_per_file}


def format_text_line(stream: str, options: IngestOptions) -> Column:
    """Join a record's fields with commas. Nulls become `null`; nothing is quoted or escaped."""
    fields = [F.coalesce(name, F.lit("null")) for name in TABLE_COLUMNS[stream]]
    if options.inline_raw:
        fields.append(inline_raw("payload"))
    return F.concat_ws(",", *fields)


def table_sink(root: str, stream: str, options: IngestOptions) -> FolderSink:
    """Return the table sink for the given stream."""
    path = f"{root}/tables/{TABLE_FOLDERS[stream]}"

    def filter_stream(records: DataFrame) -> DataFrame:
        return records.filter(F.col("stream") == stream)

    if options.table_format == "text":
        return FolderSink(
            path,
            string_schema("value"),
            lambda records: filter_stream(records).withColumn(
                "value", format_text_line(stream, options)
            ),
            by_day=True,
            file_format="text",
            options={**file_rolling_options(options), "lineSep": "\n"},
        )

    inline_columns = {"raw": inline_raw("payload")} if options.inline_raw else {}
    column_names = ["stream", *TABLE_COLUMNS[stream], *inline_columns]
    if options.keep_payloads:
        column_names += ["xml_message", "payload"]
    return FolderSink(
        path,
        f"{PROVENANCE_SCHEMA}, {string_schema(*column_names)}",
        lambda records: filter_stream(records).withColumns(inline_columns),
        by_day=True,
        options=file_rolling_options(options),
    )


def line_trace_sink(root: str, options: IngestOptions) -> FolderSink:
    """Return a sink for each delivery's line digests, since text tables have no lineage columns.

    A record spans multiple lines if one of its fields contains a line feed.
    """

    def build_trace_rows(records: DataFrame) -> DataFrame:
        is_fix = F.col("stream") == FIX_STREAM
        fix_line, trade_line = (
            format_text_line(stream, options) for stream in (FIX_STREAM, TRADE_STREAM)
        )
        lines = F.split(F.when(is_fix, fix_line).otherwise(trade_line), "\n")
        digests = F.transform(lines, lambda line: F.xxhash64(line))
        return records.filter(F.isnull("reason")).withColumn("digests", digests)

    schema = f"{PROVENANCE_SCHEMA}, stream string, digests array<bigint>"
    return FolderSink(f"{root}/line_trace", schema, build_trace_rows)


def _line_key(digest: Column | str) -> Column:
    # Use a single key column, since the optimizer would drop a constant stream from the join keys.
    return F.concat_ws("/", digest, "stream", LOAD_COLUMN).alias("key")


def _join_distinct_lines(trace_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Join `trace_df` to the deduplicated `lines` on `key`, with partitions sized to the data.

    Lines are shuffled once, including duplicates. The few hot keys whose duplicates would skew a
    partition are instead deduplicated map-side and handled by a separate skew-safe join.
    """
    spark = lines.sparkSession
    target_partition_bytes = get_size_setting(spark, ADVISORY_PARTITION_SIZE_KEY)
    total_bytes = F.sum(F.octet_length("value") + _LINE_OVERHEAD_BYTES).alias("size")
    # All non-hot keys are aggregated under a null key.
    hot_key = F.when(F.col("size") > target_partition_bytes // 4, F.col("key")).alias(
        "key"
    )
    key_sizes = (
        lines.groupBy("key")
        .agg(total_bytes)
        .groupBy(hot_key)
        .agg(F.sum("size").alias("size"))
    )
    key_sizes = materialize(key_sizes, "line-sizes")
    hot_keys = F.broadcast(key_sizes.select("key").dropna())
    non_hot_row = key_sizes.filter("key IS NULL").first()
    non_hot_bytes = non_hot_row["size"] if non_hot_row else 0
    num_partitions = max(
        non_hot_bytes // target_partition_bytes + 1,
        spark.sparkContext.defaultParallelism,
    )

    def repartition_non_hot(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "key", "left_anti").repartition(num_partitions, "key")

    def filter_hot(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, "key", "left_semi")

    return union_all(
        repartition_non_hot(trace_df).join(
            repartition_non_hot(lines).distinct(), "key"
        ),
        skew_safe_join(
            filter_hot(trace_df), filter_hot(lines).distinct(), ["key"], "inner"
        ),
    )


def traced_records(trace: DataFrame, text_tables: dict[str, DataFrame]) -> DataFrame:
    """Look up the `folder` and `line` of each traced `delivery_id` in its stream's text table."""
    labeled_tables = (
        table.withColumns(
            {"stream": F.lit(stream), "folder": F.lit(TABLE_FOLDERS[stream])}
        )
        for stream, table in text_tables.items()
    )
    lines = union_all(*labeled_tables).select(
        _line_key(F.xxhash64("value")), "folder", "value"
    )
    exploded_trace = trace.selectExpr(
        "*", "size(digests) AS pieces", "posexplode(digests) AS (piece, digest)"
    )
    matched_lines = _join_distinct_lines(
        exploded_trace.select("*", _line_key("digest")), lines
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("piece", "value")))["value"]
    multiline_records = (
        matched_lines.filter("pieces > 1")
        .groupBy(*DELIVERY_KEY, LOAD_COLUMN, "folder")
        .agg(F.array_join(sorted_lines, "\n").alias("value"))
    )
    all_records = union_all(matched_lines.filter("pieces = 1"), multiline_records)
    return all_records.selectExpr("delivery_id", "folder", "value AS line")
