"""Read data ingested by this library or a legacy system into a common schema for searching."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.operators.documents import route_index
from dealtape.operators.frames import union_all
from dealtape.options import IngestOptions
from dealtape.schemas import (
    DELIVERY_KEY,
    FIX_STREAM,
    PROVENANCE_SCHEMA,
    TABLE_FOLDERS,
    TRADE_STREAM,
)
from dealtape.sinks.base import DAY_COLUMN, string_schema
from dealtape.sinks.outputs import Outputs
from dealtape.sources import stores
from dealtape.sources.tables import read_table, table_path
from dealtape.storage import exists, has_partitions, create_empty_df

# Record columns that the tables do not store.
_MISSING_COLUMNS_SCHEMA = string_schema("reason", "effective_date", "termination_date")


class History(NamedTuple):
    """Search `documents` and archived `originals` (`stream`, `id`, `file_path`, `file_text`)."""

    documents: DataFrame
    originals: DataFrame


def _to_records(table_df: DataFrame) -> DataFrame:
    missing_columns_df = create_empty_df(
        table_df.sparkSession, f"{PROVENANCE_SCHEMA}, {_MISSING_COLUMNS_SCHEMA}"
    )
    return union_all(table_df, missing_columns_df)


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Parse the lines of both text tables into records. Fields are null unless `sound` is true."""
    parsers = {
        FIX_STREAM: stores.stored_fix_table,
        TRADE_STREAM: stores.stored_trade_table,
    }
    parsed_dfs = (
        parse(lines).withColumn("stream", F.lit(stream))
        for stream, parse in parsers.items()
    )
    return _to_records(union_all(*parsed_dfs))


def read_legacy_stores(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read a legacy system's table lines and archive files, from landed tables or raw files."""
    if exists(spark, table_path(location, "table_lines")):
        return tuple(
            read_table(spark, location, name)
            for name in ("table_lines", "archive_files")
        )
    return stores.read_table_lines(spark, location), stores.read_archive_files(
        spark, location
    )


def _open_ingested_history(
    spark: SparkSession, root: str, days: Sequence[date]
) -> History:
    def filter_days(df: DataFrame) -> DataFrame:
        return df.filter(F.col(DAY_COLUMN).isin(*days)) if days else df

    outputs = Outputs(spark, root)
    if has_partitions(spark, f"{root}/index"):
        documents = filter_days(outputs.read("index"))
    elif all(path.endswith(".parquet") for path in outputs.read("tables").inputFiles()):
        documents = route_index(_to_records(filter_days(outputs.read("tables"))))
    else:
        table_sinks = Outputs(
            spark, root, IngestOptions(table_format="text")
        ).tables.items()
        line_dfs = (
            sink.read(spark).withColumn("folder", F.lit(TABLE_FOLDERS[stream]))
            for stream, sink in table_sinks
        )
        lines = filter_days(union_all(*line_dfs)).withColumnRenamed(
            "value", "line_text"
        )
        documents = route_index(parse_line_records(lines).filter("sound"))
    originals = filter_days(outputs.read("archive")).withColumns(
        {
            "file_path": F.concat_ws("/", "stream", *DELIVERY_KEY),
            "file_text": F.col("content"),
        }
    )
    return History(documents, originals)


def open_history(
    spark: SparkSession, location: str, days: Sequence[date] = ()
) -> History:
    """Open the history at `location`: an ingestion output root or a legacy system's stores.

    An output root is searched through its index, falling back to its tables if it has none. If
    `days` is given, only those partitions are read. The `file_path` of its originals is built from
    the stream and delivery key. See `read_legacy_stores` for the legacy layouts.
    """
    if any(
        exists(spark, f"{location}/{folder}")
        for folder in ("index", "tables", "rejects")
    ):
        return _open_ingested_history(spark, location, days)
    if days:
        raise ValueError(
            "the stores of earlier systems don't say on which day a record arrived"
        )
    lines, files = read_legacy_stores(spark, location)
    return History(
        route_index(parse_line_records(lines).filter("sound")),
        stores.filter_archive_entries(files),
    )
