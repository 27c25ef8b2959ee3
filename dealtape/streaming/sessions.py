"""Streaming sessionization of FIX messages by sender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import MINUTE, time_bucket_index
from dealtape.operators.fix_tables import ORDER, QUOTE_REQUEST, extract_fix_columns
from dealtape.options import Pace
from dealtape.sinks.keyed import KeyedTable
from dealtape.streaming.runner import MaterializedView, start_stream

_COUNT_COLUMNS = ("messages", "orders", "quote_requests")
_SESSION_SCHEMA = (
    "sender string, slot bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "messages bigint, orders bigint, quote_requests bigint"
)


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    ]


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each sender's partial sessions that are within `gap_seconds` of each other."""
    duration_sql = "cast(session_end - session_start AS decimal(18,6))"
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, {duration_sql} + {gap_seconds:d})"
    )
    sessions = partial_sessions.groupBy(
        "sender", F.session_window("session_start", gap_duration)
    ).agg(*_session_aggregates())
    return sessions.drop("session_window")


def sender_sessions(
    envelopes: DataFrame, root: str, pace: Pace = Pace(), gap_seconds: int = 30 * MINUTE
) -> MaterializedView:
    """Maintain each sender's sessions: sequences of messages sent at most `gap_seconds` apart.

    Messages in the same time bucket of that length always share a session, so the stream keeps a
    partial session per sender and bucket, and a batch updates only its own buckets. Adjacent
    partial sessions are merged on read, so a late message can bridge two sessions of any age.
    The per-sender sort grows with the time range, not with message volume.
    """
    table = KeyedTable(
        envelopes.sparkSession, f"{root}/spells", _SESSION_SCHEMA, ["sender", "slot"]
    )
    partial_sessions = (
        extract_fix_columns(envelopes, ["sender", "sent_at"])
        .filter("sender != '' AND sent_at IS NOT NULL")
        .selectExpr(
            "sender",
            "sent_at AS session_start",
            "sent_at AS session_end",
            "1 AS messages",
            f"int(msg_type = '{ORDER}') AS orders",
            f"int(msg_type = '{QUOTE_REQUEST}') AS quote_requests",
        )
        .groupBy(
            "sender",
            time_bucket_index(F.col("session_start"), gap_seconds).alias("slot"),
        )
        .agg(*_session_aggregates())
    )
    query = start_stream(partial_sessions, table.upsert, root, "sessions", pace)
    return MaterializedView(query, lambda: _merge_sessions(table.read(), gap_seconds))
