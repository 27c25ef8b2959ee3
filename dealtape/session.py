"""Utilities for creating a Spark session or working with an existing one."""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache, wraps
from threading import RLock

from pyspark import SparkContext, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings, the session time zone or ANSI mode.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing is expensive enough that 1 MB of messages justifies a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SETTINGS_LOCK = RLock()


def build_session(
    name: str = "dealtape",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(name)
    if master:
        # Unix domain sockets are faster than TCP for Python workers, but cluster paths may
        # exceed the socket path length limit.
        is_local_master = master.startswith("local")
        builder = builder.master(master)
        builder = builder.config(
            "spark.python.unix.domain.socket.enabled", is_local_master
        )
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of `spark`, overridden by `settings`."""
    session = spark.newSession()
    with _SETTINGS_LOCK:
        changed_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in changed_settings:
        # Spark rejects changes to application-level settings, which both sessions already share.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the result of `read_fn` in the caller's session, with files split per `settings`.

    A file scan looks up the split size in the session that created it on every batch. Creating the
    scan in a cloned session and sharing it via a global temp view leaves the caller's settings
    unchanged.
    """
    view_name = f"files_{uuid.uuid4().hex}"
    read_fn(clone_session(spark, settings)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting such as `128m` in bytes."""
    parse_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return parse_bytes(spark.conf.get(key))


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds column expressions, per SparkContext.

    Building a column takes several JVM calls per operator. Without caching, large expressions
    would add a significant fraction of a second to every job and batch.
    """

    @cache
    def cached_build(_context: SparkContext, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
