"""Readers for legacy data stores: delimited text tables and one-file-per-message archives."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.functions.fix import INDEXED_COLUMNS
from dealtape.functions.text import empty_to_null, decode_utf8
from dealtape.functions.values import compact_date, fix_time
from dealtape.operators.frames import with_columns_evaluated_once
from dealtape.schemas import FIX_STREAM, TABLE_FOLDERS, TABLE_SCHEMAS, TRADE_STREAM
from dealtape.storage import list_child_names, exists, create_empty_df

ARCHIVE_ROOT = "/input/"

# Start and end markers of an archived STV message's XML form. The payload follows immediately.
_XML_FORM_START = '<?xml version="1.0" ?>\n<message>'
_XML_FORM_END = "</message>"


def _list_existing_folders(
    spark: SparkSession, parent: str, names: Iterable[str]
) -> list[str]:
    return [f"{parent}/{name}" for name in names if exists(spark, f"{parent}/{name}")]


def read_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lines of the text tables under `tables_dir`, with their folder and file name.

    `line_id` is unique within a read, and is stable as long as the input splits don't change.
    """
    table_dirs = _list_existing_folders(spark, tables_dir, TABLE_FOLDERS.values())
    if not table_dirs:
        raise FileNotFoundError(f"there are no text tables under {tables_dir}")
    folder_pattern = "|".join(TABLE_FOLDERS.values())
    lines = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(table_dirs)
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract("_metadata.file_path", f".*/({folder_pattern})/", 1).alias(
            "folder"
        ),
        F.col("_metadata.file_name"),
        F.col("value").alias("line_text"),
    )


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive with one folder per stream, rebasing file paths onto ARCHIVE_ROOT.

    Text table folders located alongside the stream folders are skipped.
    """
    names = set(list_child_names(spark, archive_dir)) - set(TABLE_FOLDERS.values())
    if not names:
        return create_empty_df(spark, TABLE_SCHEMAS["archive_files"])
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    modified_utc = F.to_utc_timestamp("modificationTime", F.current_timezone())
    return reader.load(
        _list_existing_folders(spark, archive_dir, sorted(names))
    ).select(
        F.concat(F.lit(ARCHIVE_ROOT), F.substring_index("path", "/", -2)).alias(
            "file_path"
        ),
        modified_utc.cast("timestamp_ntz").alias("modified_ts"),
        decode_utf8(F.col("content")).alias("file_text"),
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add `id` (the first field) and `stream` (null for empty lines and unknown folders)."""
    folder = F.when(F.col("line_text") != "", F.col("folder"))
    stream = F.coalesce(
        *(F.when(folder == name, stream) for stream, name in TABLE_FOLDERS.items())
    )
    return lines.withColumns(
        {"stream": stream, "id": F.substring_index("line_text", ",", 1)}
    )


def _split_lines(lines: DataFrame, stream: str) -> DataFrame:
    stream_lines = lines.filter(F.col("folder") == TABLE_FOLDERS[stream])
    return with_columns_evaluated_once(
        stream_lines, {"pieces": F.split("line_text", ",")}
    )


def _assign_field_columns(
    split_df: DataFrame, is_valid: Column, names: tuple[str, ...]
) -> DataFrame:
    fields = {
        name: F.when(F.col("sound"), F.get("pieces", i)) for i, name in enumerate(names)
    }
    return split_df.withColumn("sound", is_valid).withColumns(fields).drop("pieces")


def _parse_null_literal(name: str) -> Column:
    return F.nullif(name, F.lit("null"))


def with_typed_tags(fix_df: DataFrame) -> DataFrame:
    """Parse tags 52, 60 and 75 into `sending_time`, `transact_time` and `trade_date`."""
    return fix_df.withColumns(
        {
            "sending_time": fix_time(F.col("tag52")),
            "transact_time": fix_time(F.col("tag60")),
            "trade_date": compact_date(F.col("tag75")),
        }
    )


def stored_fix_table(lines: DataFrame) -> DataFrame:
    """Parse the FIX text table into typed columns, null for malformed lines (`sound` is false).

    Values in these files are unquoted, so an embedded comma shifts the later columns. This is
    detected from the field count, allowing for one extra field that holds an inline payload.
    """
    is_valid = F.expr(
        "size(pieces) = 8 OR (size(pieces) = 9 AND startswith(get(pieces, 8), '8=FIX'))"
    )
    table = _assign_field_columns(
        _split_lines(lines, FIX_STREAM), is_valid, ("id", *INDEXED_COLUMNS, "raw")
    )
    return with_typed_tags(table.withColumn("id", _parse_null_literal("id")))


def stored_trade_table(lines: DataFrame) -> DataFrame:
    """Parse the trade text table into columns, null for malformed lines (`sound` is false)."""
    is_valid = F.expr("size(pieces) IN (4, 5) AND get(pieces, 2) IN ('RAW', 'XML')")
    names = ("id", "source_id", "content_type", "trade_id", "raw")
    table = _assign_field_columns(_split_lines(lines, TRADE_STREAM), is_valid, names)
    nullable_columns = ("id", "source_id", "trade_id")
    return table.withColumns(
        {name: _parse_null_literal(name) for name in nullable_columns}
    )


def _archive_stream() -> Column:
    path = F.col("file_path")
    return F.coalesce(
        *(
            F.when(path.startswith(f"{ARCHIVE_ROOT}{name}/"), name)
            for name in TABLE_FOLDERS
        )
    )


def with_entry_ids(files: DataFrame) -> DataFrame:
    """Add `stream`, `id` and `copy_no` (the N in `id(N)`); all null outside the stream folders."""
    entries = files.withColumn("stream", _archive_stream())
    file_name = F.substr("file_path", F.length("stream") + (len(ARCHIVE_ROOT) + 2))
    copy_suffix_pattern = r"\((\d{1,9})\)\z"
    return entries.withColumns(
        {
            "id": F.regexp_replace(file_name, copy_suffix_pattern, ""),
            "copy_no": empty_to_null(
                F.regexp_extract(file_name, copy_suffix_pattern, 1)
            ).cast("int"),
        }
    )


def filter_archive_entries(files: DataFrame) -> DataFrame:
    """Return the files inside a stream folder, with their `stream`, `id` and `copy_no`."""
    return with_entry_ids(files).filter(F.isnotnull("stream"))


def filter_unmatched_files(files: DataFrame) -> DataFrame:
    """Return the files that are not in any stream folder."""
    return files.filter(_archive_stream().isNull())


def split_xml_form(entries: DataFrame) -> DataFrame:
    """Split `file_text` into `xml_form` ("" if absent) and `payload`."""
    text = F.col("file_text")
    has_form = (F.col("stream") == TRADE_STREAM) & text.startswith(_XML_FORM_START)
    with_end_position = entries.withColumn(
        "end_at", F.when(has_form, F.instr(text, _XML_FORM_END))
    )
    form_length = F.when(
        F.col("end_at") > 0, F.col("end_at") + (len(_XML_FORM_END) - 1)
    )
    return with_end_position.withColumns(
        {
            "xml_form": F.coalesce(F.left(text, form_length), F.lit("")),
            "payload": F.coalesce(F.substr(text, form_length + 1), text),
        }
    ).drop("end_at")
