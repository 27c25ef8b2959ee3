"""Archive lookup, search and compaction, and reconciliation against the text tables."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.operators.frames import (
    skew_safe_join,
    union_all,
    with_columns_evaluated_once,
)
from dealtape.sinks.archive import archived_payload
from dealtape.sources.stores import (
    filter_archive_entries,
    split_xml_form,
    filter_unmatched_files,
    with_line_ids,
)
from dealtape.storage import materialize


def fetch_originals(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return all archived copies for each distinct request, or a single row with `found` false.

    Uses an inner join plus an anti join, because Spark could not split an outer join on an id
    skewed by many copies. The anti join for missing ids reads only the file paths.
    """
    distinct_requests = requests.select("case_id", "stream_name", "doc_id").distinct()
    join_keys = ["stream_name", "doc_id"]
    entries = filter_archive_entries(files).withColumnsRenamed(
        {"stream": "stream_name", "id": "doc_id"}
    )
    found = distinct_requests.join(entries, join_keys)
    missing = skew_safe_join(
        distinct_requests, entries.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return union_all(found, missing).selectExpr(
        "case_id",
        *join_keys,
        "file_path",
        "file_path IS NOT NULL AS found",
        "file_text",
    )


def fetch_hits(hits: DataFrame, archive: DataFrame) -> DataFrame:
    """For each search, return all archive table rows that match a hit on stream and id.

    The hits are materialized first so that Spark knows their size and can avoid an archive shuffle.
    """
    grouped_hits = hits.groupBy("search_id", "stream", "id").agg(
        F.collect_list("delivery_id").alias("hit_deliveries")
    )
    return archive.join(materialize(grouped_hits, "hits"), ["stream", "id"]).select(
        "search_id",
        "delivery_id",
        "stream",
        "id",
        F.array_contains("hit_deliveries", F.col("delivery_id")).alias("is_hit"),
        archived_payload().alias("payload"),
    )


def search_archive_text(files: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count whole-word or whole-phrase matches of each term per file, ignoring ASCII case."""

    def count_occurrences(term: str) -> Column:
        pattern = rf"(?i)(?<![A-Za-z0-9]){re.escape(term)}(?![A-Za-z0-9])"
        # Prefilter with a substring check so that most files skip the much slower regex.
        may_match = (
            F.col("lowered").contains(term.lower()) if term.isascii() else F.lit(True)
        )
        match_count = F.when(may_match, F.regexp_count("file_text", F.lit(pattern)))
        return F.struct(
            F.lit(term).alias("term"), match_count.cast("bigint").alias("occurrences")
        )

    term_counts = F.inline(F.array(*map(count_occurrences, terms)))
    lowercased = with_columns_evaluated_once(files, {"lowered": F.lower("file_text")})
    return lowercased.select("file_path", term_counts).filter("occurrences > 0")


def compact_archive(files: DataFrame, root: str) -> DataFrame:
    """Compact small archive files into a table under `root` and return it. Logs unmatched files."""
    entries = split_xml_form(filter_archive_entries(files)).select(
        "file_path", "stream", "id", "copy_no", "modified_ts", "xml_form", "payload"
    )
    entries.write.partitionBy("stream").parquet(f"{root}/archive")
    filter_unmatched_files(files).select("file_path", "modified_ts").write.parquet(
        f"{root}/strays"
    )
    compacted = files.sparkSession.read.schema(entries.schema).parquet(
        f"{root}/archive"
    )
    return compacted.select(*entries.columns)


def reconcile_tables_with_archive(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ids whose line count in the text tables differs from their archived file count."""
    keyed_lines = with_line_ids(lines).filter(F.isnotnull("stream"))
    table_ids = keyed_lines.select("stream", "id", F.lit(True).alias("in_table"))
    archive_ids = filter_archive_entries(files).select(
        "stream", "id", F.lit(False).alias("in_table")
    )
    status = (
        F.when(F.col("archive_rows") == 0, "not_archived")
        .when(F.col("table_rows") == 0, "not_in_table")
        .otherwise("count_differs")
    )
    return (
        table_ids.unionByName(archive_ids)
        .groupBy("stream", "id")
        .agg(
            F.expr("count_if(in_table) AS table_rows"),
            F.expr("count_if(NOT in_table) AS archive_rows"),
        )
        .filter("table_rows != archive_rows")
        .withColumn("status", status)
    )
