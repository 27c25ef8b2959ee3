"""The sink protocol, a partitioned file sink and shared helpers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealtape.operators.frames import skew_safe_join
from dealtape.schemas import DELIVERY_KEY
from dealtape.session import (
    OPEN_COST_KEY,
    SPLIT_SIZE_KEY,
    read_with_settings,
    get_size_setting,
)
from dealtape.storage import exists, has_partitions, create_empty_df, stored

# Partition column identifying the load that wrote a row: a streaming micro-batch, an input file
# of a batch job, or a backfilled day.
LOAD_COLUMN = "load"
# Partition column holding the date of `ingest_ts`.
DAY_COLUMN = "day"

_LISTING_SCHEMA = f"path string, modificationTime timestamp, length bigint, content binary, {LOAD_COLUMN} string"


class Sink(Protocol):
    """A destination for normalized records. Writes must be idempotent per load."""

    def write(self, records: DataFrame, load: Column) -> None: ...

    def replace(self, records: DataFrame, loads: DataFrame) -> None:
        """Overwrite `loads` with `records`, which must include the load column."""
        self.write(records, F.col(LOAD_COLUMN))


def _identity(records: DataFrame) -> DataFrame:
    return records


@dataclass(frozen=True)
class FolderSink:
    """Writes files under `path`, partitioned by `split_by`, optionally by day, and by load.

    Writing a load overwrites only that load's partitions, which makes replays idempotent.
    `rows` transforms records into rows that have at least the columns of `schema`.

    If a replaced load has no new rows for one of its partitions, that partition is not deleted.
    Its files are listed under `_superseded`, so `read` skips them and a retention policy can
    clean them up.
    """

    path: str
    schema: str
    rows: Callable[[DataFrame], DataFrame] = _identity
    split_by: tuple[str, ...] = ()
    by_day: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def _levels(self) -> tuple[str, ...]:
        return (
            (*self.split_by, DAY_COLUMN, LOAD_COLUMN)
            if self.by_day
            else (*self.split_by, LOAD_COLUMN)
        )

    @property
    def _superseded(self) -> str:
        return f"{self.path}/_superseded/files"

    def write(self, records: DataFrame, load: Column) -> None:
        self._write_rows(self.rows(records), load, "overwrite")

    def replace(self, records: DataFrame, loads: DataFrame) -> None:
        """Overwrite `loads` with `records`, including loads that no longer have any rows."""
        files = self._files_of(loads)
        if files.isEmpty():
            self.write(records, F.col(LOAD_COLUMN))
            return
        with stored(files, "earlier-files") as previous_files:
            self.write(records, F.col(LOAD_COLUMN))
            stale_files = self._files_of(loads).join(
                previous_files, "file", "left_semi"
            )
            if not stale_files.isEmpty():
                stale_files.write.mode("append").text(self._superseded)

    def merge(self, records: DataFrame) -> None:
        """Append each record to its load, skipping delivery keys that the load already contains."""
        rows = self.rows(records)
        join_keys = [*DELIVERY_KEY, LOAD_COLUMN]
        existing = self.read(records.sparkSession).join(
            rows.select(LOAD_COLUMN), LOAD_COLUMN, "left_semi"
        )
        # Semi-join against the small set of new rows first to avoid shuffling the existing rows.
        duplicate_keys = skew_safe_join(
            existing.select(join_keys), rows.select(join_keys), join_keys, "left_semi"
        )
        self._write_rows(
            skew_safe_join(rows, duplicate_keys, join_keys, "left_anti"),
            F.col(LOAD_COLUMN),
            "append",
        )

    def _write_rows(self, rows: DataFrame, load: Column, mode: str) -> None:
        columns = [*StructType.fromDDL(self.schema).names, load.alias(LOAD_COLUMN)]
        if self.by_day:
            columns.append(F.col("ingest_ts").cast("date").alias(DAY_COLUMN))
        writer = (
            rows.select(columns)
            .write.format(self.file_format)
            .partitionBy(*self._levels)
        )
        writer.mode(mode).options(
            partitionOverwriteMode="dynamic", **self.options
        ).save(self.path)

    def _file(self) -> Column:
        """Return each row's file path relative to the sink path, so the root can be relocated."""
        return F.substring_index(
            "_metadata.file_path", "/", -1 - len(self._levels)
        ).alias("file")

    def _files_of(self, loads: DataFrame) -> DataFrame:
        """List the files belonging to `loads` in a `file` column, without opening them."""
        spark = loads.sparkSession
        if not has_partitions(spark, self.path):
            return create_empty_df(spark, "file string")
        listing = (
            spark.read.format("binaryFile").schema(_LISTING_SCHEMA).load(self.path)
        )
        files = listing.select(LOAD_COLUMN, self._file())
        return files.join(loads, LOAD_COLUMN, "left_semi").drop(LOAD_COLUMN)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows in the sink, excluding superseded files."""
        schema = f"{self.schema}, {LOAD_COLUMN} string" + (
            f", {DAY_COLUMN} date" if self.by_day else ""
        )
        if not has_partitions(spark, self.path):
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.file_format).options(**self.options)
        rows = reader.schema(schema).load(self.path)
        if not exists(spark, self._superseded):
            return rows
        superseded = spark.read.text(self._superseded).toDF("file")
        return (
            rows.select("*", self._file())
            .join(superseded, "file", "left_anti")
            .drop("file")
        )

    def read_in_splits(self, spark: SparkSession, max_bytes: int) -> DataFrame:
        """Like `read`, but with input splits of at most `max_bytes`."""
        session_split_size = get_size_setting(spark, SPLIT_SIZE_KEY)
        split_size = min(max_bytes, session_split_size)
        # Scale the file open cost with the split size so small files are still packed into one task.
        open_cost = (
            get_size_setting(spark, OPEN_COST_KEY) * split_size // session_split_size
        )
        return read_with_settings(
            spark,
            {SPLIT_SIZE_KEY: str(split_size), OPEN_COST_KEY: str(open_cost)},
            self.read,
        )


def derive_load_name(prefix: str, *key_columns: str) -> Column:
    """Return an aggregate that derives a load name from an order-independent `key_columns` hash."""
    fingerprint = F.xxhash64(
        F.count("*"), F.sum(F.xxhash64(*key_columns).cast("decimal(38)"))
    )
    return F.format_string("%s-%016x", F.lit(prefix), fingerprint).alias(LOAD_COLUMN)


def string_schema(*names: str) -> str:
    """Return a DDL schema with a string column for each name."""
    return ", ".join(f"{name} string" for name in names)
