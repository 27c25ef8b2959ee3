"""A Parquet table with one row per key, maintained through sequentially numbered upserts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealtape.operators.frames import last_per_key
from dealtape.storage import ManagedFolders, list_child_names, exists, create_empty_df

# Upserting a row with this flag set deletes its key from the table.
TOMBSTONE_COLUMN = "removed"

_RUN_FOLDER_PATTERN = re.compile(r"(\d+)-(?:changes|level(\d+)-from(\d+))")


class _Run(NamedTuple):
    """A folder holding the result of upserts `first` through `last`, compacted `level` times."""

    last: int
    level: int
    first: int

    @property
    def name(self) -> str:
        suffix = f"level{self.level}-from{self.first}" if self.level else "changes"
        return f"{self.last:012d}-{suffix}"


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest upsert number for each key.

    Each upsert writes only its changed rows, to a separate folder. Once a level has `merge_every`
    folders, they are compacted into one folder at the next level. Write and read amplification are
    therefore logarithmic in the number of upserts. A folder is visible once its write completes.

    Superseded folders are retained until the next compaction, for in-flight readers. At that point
    the ones this instance wrote are deleted. Those from earlier job runs are never deleted;
    `superseded` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.merge_every = merge_every
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, {TOMBSTONE_COLUMN} boolean, upsert_no bigint"
        self._own_folders = ManagedFolders(spark)

    def _folder(self, run: _Run) -> str:
        return f"{self.path}/{run.name}"

    def _runs(self) -> tuple[list[_Run], list[_Run]]:
        """Return the committed, active runs (newest first) and the runs they supersede."""
        matches = filter(
            None,
            map(_RUN_FOLDER_PATTERN.fullmatch, list_child_names(self.spark, self.path)),
        )
        runs = (
            _Run(int(match[1]), int(match[2] or 0), int(match[3] or match[1]))
            for match in matches
        )
        active_runs, superseded_runs = [], []
        for run in sorted(runs, reverse=True):
            if active_runs and run.last >= active_runs[-1].first:
                superseded_runs.append(run)
            elif exists(self.spark, f"{self._folder(run)}/_SUCCESS"):
                active_runs.append(run)
        return active_runs, superseded_runs

    def has(self, upsert_no: int) -> bool:
        """Return whether the given upsert has been applied."""
        return any(run.first <= upsert_no <= run.last for run in self._runs()[0])

    def superseded(self) -> list[str]:
        """Return the paths of superseded folders, which new readers no longer need."""
        return [self._folder(run) for run in self._runs()[1]]

    def _latest(self, runs: list[_Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, self._stored_schema)
        df = self.spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, runs)
        )
        return last_per_key(df, self.keys, ["upsert_no"]) if len(runs) > 1 else df

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return (
            self._latest(self._runs()[0])
            .filter(~F.col(TOMBSTONE_COLUMN))
            .select(*self._columns)
        )

    def _write(self, df: DataFrame, run: _Run) -> None:
        is_tombstone = (
            F.expr(f"{TOMBSTONE_COLUMN} IS TRUE")
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False)
        )
        upsert_no = F.lit(run.last).cast("bigint").alias("upsert_no")
        writer = df.select(
            *self._columns, is_tombstone.alias(TOMBSTONE_COLUMN), upsert_no
        ).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.mode("overwrite").parquet(self._own_folders.claim(self._folder(run)))

    def _due_for_merging(self) -> tuple[list[_Run], bool]:
        """Return the newest runs if enough share a level, and whether they span the whole table."""
        active_runs = self._runs()[0]
        candidates = [
            run
            for run in active_runs[: self.merge_every]
            if run.level == active_runs[0].level
        ]
        return (
            candidates if len(candidates) == self.merge_every else []
        ), candidates == active_runs

    def upsert(self, df: DataFrame, upsert_no: int) -> None:
        """Insert, update or delete the rows in `df`, one per key. Upserts are idempotent."""
        self._write(df, _Run(upsert_no, 0, upsert_no))
        runs_to_merge, is_full_compaction = self._due_for_merging()
        if runs_to_merge:
            self._own_folders.remove(*self.superseded())
        while runs_to_merge:
            # Tombstones must be retained as long as an older run may still contain their key.
            merged_df = self._latest(runs_to_merge).filter(
                ~(F.col(TOMBSTONE_COLUMN) & F.lit(is_full_compaction))
            )
            self._write(
                merged_df,
                _Run(
                    runs_to_merge[0].last,
                    runs_to_merge[0].level + 1,
                    runs_to_merge[-1].first,
                ),
            )
            runs_to_merge, is_full_compaction = self._due_for_merging()
