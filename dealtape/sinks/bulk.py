"""Bulk requests that send the search documents to a search service.

Requests are spooled to JSON Lines files, one file per writer. Each request starts with a header
line containing its writer and request number, followed by an action line and a document line per
record. Requests are separated by an empty line.
"""

import json
import time
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.functions.text import substring_after, concat_parts
from dealtape.schemas import DELIVERY_KEY
from dealtape.sinks.base import LOAD_COLUMN, FolderSink, derive_load_name
from dealtape.sinks.index import index_documents
from dealtape.storage import stored

# Sends one request body and raises if any of its documents is rejected. Runs on the executors.
Sender = Callable[[str], None]

# The `_id` is built from the delivery key, so resending a document is idempotent.
_BULK_ACTION_EXPR = """to_json(named_struct('index', named_struct(
    '_index', index_name,
    '_type', doc_type,
    '_id', concat(feed, ':', coalesce(string(shard), ''), ':', delivery_id))))"""

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a partition.
_ROWS_PER_TASK = 1 << 33


class DeliveryError(RuntimeError):
    """Raised when the search service rejects part of a load."""


def bulk_index(documents: DataFrame, bulk_size: int) -> DataFrame:
    """Assign each document a `writer`, `request_no` and `slot`, without a shuffle.

    Each task is one writer, and only its last request can be smaller than `bulk_size`. The numbers
    are only valid for one task attempt, so the same task must write them, with no shuffle between.
    """
    numbered_df = documents.withColumn(
        "row_no", F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    return numbered_df.withColumns(
        {
            "writer": F.spark_partition_id().cast("bigint"),
            "request_no": F.expr(f"row_no DIV {bulk_size:d} + 1"),
            "slot": F.expr(f"int(row_no % {bulk_size:d} + 1)"),
        }
    )


def _build_spool_lines(batched_df: DataFrame) -> DataFrame:
    is_first_in_request = F.col("slot") == 1
    lines = F.concat_ws(
        "\n",
        F.when(is_first_in_request & (F.col("request_no") > 1), ""),
        F.when(is_first_in_request, F.to_json(F.struct("writer", "request_no"))),
        F.expr(_BULK_ACTION_EXPR),
        "document",
    )
    return batched_df.withColumn("value", lines)


def unpack_requests(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per document, with its position in the request as `slot`."""
    slots_df = requests.select(
        "writer", "request_no", F.split("body", "\n").alias("lines")
    )
    slots_df = slots_df.withColumn(
        "slot", F.expr("explode(sequence(1, int(size(lines) / 2)))")
    )
    parsed_df = slots_df.withColumns(
        {
            "action": F.from_json(
                F.expr("lines[2 * slot - 2]"),
                "index struct<_index: string, _id: string>",
            ),
            "document": F.from_json(F.expr("lines[2 * slot - 1]"), "id string"),
        }
    )
    return parsed_df.selectExpr(
        "bigint(substring_index(action.index._id, ':', -1)) AS delivery_id",
        "action.index._index AS index_name",
        "document.id",
        "writer",
        "request_no",
        "slot",
    )


def http_sender(url: str, timeout_seconds: float = 60) -> Sender:
    """Return a sender that posts to the `_bulk` endpoint of a search service."""

    def send(body: str) -> None:
        headers = {"Content-Type": "application/x-ndjson"}
        request = urllib.request.Request(
            f"{url.rstrip('/')}/_bulk", body.encode(), headers
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            results = [item["index"] for item in json.load(response)["items"]]
        if errors := [result["error"] for result in results if "error" in result]:
            raise OSError(
                f"{len(errors)} of {len(results)} documents refused: {errors[0]}"
            )

    return send


def send_requests(
    requests: DataFrame,
    send: Sender,
    max_attempts: int = 3,
    backoff_seconds: float = 0.5,
) -> DataFrame:
    """Send each request with retries and add an `error` column, null unless all attempts failed."""

    def send_with_retries(body: str) -> str | None:
        last_error = None
        for attempt in range(max_attempts):
            time.sleep(backoff_seconds * attempt)
            try:
                send(body)
                return None
            except Exception as exc:
                last_error = repr(exc)
        return last_error

    def send_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [send_with_retries(body.as_py()) for body in bodies], pa.string()
        )

    return requests.withColumn(
        "error", F.arrow_udf(send_batch, "string").asNondeterministic()("body")
    )


class BulkSink:
    """Spools a load's requests under `root` and, if a sender is given, sends them from the spool.

    The outcome of every request is written before `DeliveryError` is raised for any failures.
    """

    def __init__(self, root: str, bulk_size: int, send: Sender | None = None) -> None:
        self.bulk_size, self.send = bulk_size, send
        spool_path = f"{root}/bulk_requests"
        self._lines, self._requests = (
            FolderSink(
                spool_path,
                "value string",
                file_format="text",
                options={"lineSep": separator},
            )
            for separator in ("\n", "\n\n")
        )
        self.outcomes = FolderSink(
            f"{root}/bulk_outcomes",
            "writer bigint, request_no bigint, documents int, error string",
        )
        self._contents = FolderSink(f"{root}/bulk_contents", "version string")

    def write(self, records: DataFrame, load: Column) -> None:
        self._spool(index_documents(records), load)
        if self.send is not None:
            self._deliver(records.sparkSession, load)

    def replace(self, records: DataFrame, loads: DataFrame) -> None:
        """Write several loads to a single spool, since a request may mix their documents.

        A load that was already spooled with the same documents is skipped. It is resent only if
        the service has not yet accepted every request in that spool.
        """
        spark = records.sparkSession
        columns = [*DELIVERY_KEY, "index_name", "doc_type", "document"]
        with stored(
            index_documents(records).select(LOAD_COLUMN, *columns), "documents"
        ) as documents:
            version = derive_load_name("documents", *columns).alias("version")
            with stored(
                documents.groupBy(LOAD_COLUMN).agg(version), "versions"
            ) as versions:
                self._spool_new(documents, versions)
                for spool_name in self._undelivered(versions) if self.send else ():
                    self._deliver(spark, F.lit(spool_name))

    def _spool(self, documents: DataFrame, load: Column) -> None:
        self._lines.write(
            _build_spool_lines(bulk_index(documents, self.bulk_size)), load
        )

    def _spool_new(self, documents: DataFrame, versions: DataFrame) -> None:
        new_versions = versions.join(
            self._contents.read(documents.sparkSession), "version", "left_anti"
        )
        new_count, spool_name = new_versions.agg(
            F.count("*"), derive_load_name("loads", "version")
        ).first()
        if new_count:
            self._spool(
                documents.join(new_versions, LOAD_COLUMN, "left_semi"),
                F.lit(spool_name),
            )
            self._contents.write(new_versions, F.lit(spool_name))

    def _undelivered(self, versions: DataFrame) -> list[str]:
        """Return the pending spool names for these versions, one per run that did not deliver."""
        spark = versions.sparkSession
        spools = (
            self._contents.read(spark)
            .join(versions, "version", "left_semi")
            .select(LOAD_COLUMN)
        )
        error_counts = (
            self.outcomes.read(spark)
            .groupBy(LOAD_COLUMN)
            .agg(F.count("error").alias("errors"))
        )
        pending_spools = spools.distinct().join(
            error_counts.filter("errors = 0"), LOAD_COLUMN, "left_anti"
        )
        return sorted(name for (name,) in pending_spools.collect())

    def _deliver(self, spark: SparkSession, load: Column) -> None:
        load_filter = F.col(LOAD_COLUMN) == load
        self.outcomes.write(
            send_requests(self.read(spark).filter(load_filter), self.send), load
        )
        outcomes = self.outcomes.read(spark).filter(load_filter)
        failed_count, sample_error = outcomes.agg(
            F.count("error"), F.max("error")
        ).first()
        if failed_count:
            raise DeliveryError(
                f"{failed_count} bulk requests failed, one with {sample_error}; see {self.outcomes.path}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per spooled request, with its `body` and its number of `documents`."""
        first_line = F.substring_index("value", "\n", 1)
        rest = substring_after("value", "\n")
        header = F.from_json(first_line, "writer bigint, request_no bigint")
        body = F.when(F.col("value").endswith("\n"), rest).otherwise(
            concat_parts(rest, "\n")
        )
        document_count = (F.size(F.split("body", "\n")) / 2).cast("int")
        return (
            self._requests.read(spark)
            .select(LOAD_COLUMN, header.alias("heading"), body.alias("body"))
            .select(LOAD_COLUMN, "heading.*", "body", document_count.alias("documents"))
        )
