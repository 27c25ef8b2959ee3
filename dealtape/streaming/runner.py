"""Shared helpers for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealtape.options import Pace
from dealtape.session import is_local, session_settings

log = logging.getLogger(__name__)

_PROGRESS_INTERVAL_SECONDS = 5
_BATCH_LOG_FORMAT = "%s: batch %d took in %d rows"

# No job here drops late rows, so state is never evicted. RocksDB keeps it off-heap, and
# changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    # Cached batches are mostly payloads, which don't benefit from dictionary compression.
    settings = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    if is_local(spark):
        # State partitions are never coalesced, and having more than cores doesn't help locally.
        configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(configured_partitions, cores)
        )
    return settings


def start_stream(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    root: str,
    name: str,
    limits: Pace,
) -> StreamingQuery:
    """Start a query that passes each batch of `df` to `batch_handler`, checkpointing under `root`.

    A batch is committed only when `batch_handler` returns. When restarted with the same `root`
    and `name`, the query replays the uncommitted batch and continues from there.
    """
    writer = df.writeStream.queryName(f"{name}-{crc32(root.encode()):08x}")
    writer = writer.outputMode("update").foreachBatch(batch_handler)
    writer = writer.option("checkpointLocation", f"{root}/progress/{name}")
    if limits.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(limits.every_seconds * 1000)} milliseconds"
        )
    with session_settings(df.sparkSession, _get_stream_settings(df.sparkSession)):
        return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, logging batch row counts. If one fails, stop them all."""
    last_logged_batch = dict.fromkeys(queries, -1)
    try:
        while last_logged_batch:
            for query in list(last_logged_batch):
                terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_logged_batch[query]
                        and progress.numInputRows
                    ):
                        last_logged_batch[query] = progress.batchId
                        log.info(
                            _BATCH_LOG_FORMAT,
                            progress.name,
                            progress.batchId,
                            progress.numInputRows,
                        )
                if terminated:
                    del last_logged_batch[query]
    finally:
        for query in last_logged_batch:
            query.stop()


@dataclass(frozen=True)
class MaterializedView:
    """A running streaming query and a reader for the result it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        await_queries(self.query)
        return self.read()
