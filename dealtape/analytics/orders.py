"""Reconstruct orders, quote requests and sessions from FIX messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealtape.functions.times import micros_between
from dealtape.functions.values import total
from dealtape.operators.fix_tables import (
    CANCEL,
    EXECUTION_REPORT,
    ORDER,
    QUOTE,
    QUOTE_ANSWER,
    QUOTE_REQUEST,
    REPLACE,
    SEND_ORDERING,
    deduplicate_by_arrival,
    extract_fix_columns,
)
from dealtape.operators.frames import skew_safe_join
from dealtape.operators.graphs import find_roots
from dealtape.storage import materialize

# Sequence numbers are grouped into blocks of this size. They have at most nine digits, so both
# the size of a block and the number of blocks per session stay bounded.
_SEQUENCE_BLOCK_SIZE = 16_384


def fix_sequence_gaps(envelopes: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers per sender, target and day."""
    session_keys = ["sender", "target", "session_day"]
    messages = (
        extract_fix_columns(envelopes, ["sender", "target", "sent_at", "sequence_no"])
        .filter(
            "sender != '' AND target != '' AND sent_at IS NOT NULL AND sequence_no >= 1"
        )
        .withColumn("session_day", F.expr("date(sent_at)"))
    )
    blocks = messages.groupBy(
        *session_keys, F.expr(f"sequence_no DIV {_SEQUENCE_BLOCK_SIZE} AS block")
    ).agg(F.expr("sort_array(collect_set(bigint(sequence_no))) AS numbers"))
    # A gap falls either between adjacent numbers within a block or between consecutive blocks.
    pairs_expr = "inline(arrays_zip(numbers, slice(numbers, 2, size(numbers)))) AS (below, above)"
    intra_block_pairs = blocks.selectExpr(*session_keys, pairs_expr)
    block_bounds = blocks.selectExpr(
        *session_keys, "numbers[0] AS above", "element_at(numbers, -1) AS highest"
    )
    previous_max = F.lag("highest", default=0).over(
        Window.partitionBy(*session_keys).orderBy("above")
    )
    inter_block_pairs = block_bounds.select(
        *session_keys, previous_max.alias("below"), "above"
    )
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter("above - below > 1")
        .selectExpr(
            *session_keys,
            "below + 1 AS gap_from",
            "above - 1 AS gap_to",
            "above - below - 1 AS missing",
        )
    )


def order_lifecycle(envelopes: DataFrame) -> DataFrame:
    """Summarize each order's final status, replacement count, filled quantity and average price."""
    fields = [
        "exec_id",
        "order_id",
        "symbol",
        "status",
        "exec_type",
        "fill_quantity",
        "fill_price",
    ]
    messages = extract_fix_columns(
        envelopes, [*fields, "sent_at", "sequence_no"], [EXECUTION_REPORT]
    )
    is_fill = F.expr("exec_type = 'F' AND fill_quantity > 0 AND fill_price IS NOT NULL")
    reports = (
        deduplicate_by_arrival(messages, "exec_id")
        .filter("order_id != ''")
        .withColumn("filled", F.when(is_fill, F.col("fill_quantity")))
    )
    orders = reports.groupBy("order_id").agg(
        F.max_by(F.struct("symbol", "status"), F.struct(*SEND_ORDERING)).alias("last"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count("*").alias("reports"),
        F.expr("count_if(exec_type = '5') AS replacements"),
        F.count("filled").alias("fills"),
        total("filled").alias("filled_quantity"),
        F.expr(
            "sum(double(filled) * double(fill_price)) / double(sum(filled)) AS average_price"
        ),
    )
    return orders.select("order_id", "last.*", *orders.columns[2:])


def order_chain_roots(envelopes: DataFrame) -> DataFrame:
    """Resolve each request's root order, depth and chain status: `complete`, `broken` or `loop`."""
    messages = extract_fix_columns(
        envelopes, ["request_id", "follows"], [ORDER, REPLACE, CANCEL]
    )
    requests = deduplicate_by_arrival(messages, "request_id").selectExpr(
        "request_id AS node",
        "msg_type AS label",
        f"if(msg_type = '{ORDER}', NULL, follows) AS parent",
    )
    status = (
        F.when(F.isnull("root"), "loop")
        .when(F.col("root_label") == ORDER, "complete")
        .otherwise("broken")
    )
    return find_roots(requests).select(
        F.col("node").alias("request_id"),
        F.col("label").alias("tag35"),
        F.col("root").alias("root_id"),
        "depth",
        status.alias("status"),
    )


def quote_request_outcomes(envelopes: DataFrame) -> DataFrame:
    """Return the quote count, time to first quote and outcome of each quote request."""
    fields = ["quote_request_id", "quote_id", "sender", "symbol", "sent_at", "answer"]
    messages = extract_fix_columns(
        envelopes, fields, [QUOTE_REQUEST, QUOTE, QUOTE_ANSWER]
    )
    messages = materialize(messages.drop("feed"), "quote-messages")

    def filter_by_type(msg_type: str) -> DataFrame:
        return messages.filter(F.col("msg_type") == msg_type)

    answers = (
        filter_by_type(QUOTE_ANSWER)
        .groupBy("quote_id")
        .agg(F.expr("any(answer = '1') AS hit"))
    )
    quotes = (
        filter_by_type(QUOTE)
        .filter("quote_id != ''")
        .groupBy("quote_request_id", "quote_id")
        .agg(F.min("sent_at").alias("quoted_at"))
    )
    responses = (
        skew_safe_join(quotes, answers, ["quote_id"])
        .groupBy("quote_request_id")
        .agg(
            F.count("*").alias("quotes"),
            F.min("quoted_at").alias("quoted_at"),
            F.bool_or("hit").alias("hit"),
        )
    )
    outcome = (
        F.when(F.col("hit"), "hit")
        .when(F.isnotnull("hit"), "passed")
        .when(F.isnotnull("quotes"), "unanswered")
        .otherwise("unquoted")
    )
    requests = deduplicate_by_arrival(filter_by_type(QUOTE_REQUEST), "quote_request_id")
    return requests.join(responses, "quote_request_id", "left").select(
        F.col("quote_request_id").alias("request_id"),
        F.col("sender").alias("client"),
        "symbol",
        F.col("sent_at").alias("requested_at"),
        F.coalesce("quotes", F.lit(0)).alias("quotes"),
        micros_between(F.col("sent_at"), F.col("quoted_at")).alias("response_micros"),
        outcome.alias("outcome"),
    )
