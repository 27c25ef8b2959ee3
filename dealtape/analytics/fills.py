"""Prices, positions and execution quality from the fills in the FIX feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import HOUR, interval_seconds, time_bucket_start
from dealtape.functions.values import TOTAL_TYPE, total
from dealtape.operators import ordered
from dealtape.operators.fix_tables import (
    EXECUTION_REPORT,
    QUOTE,
    deduplicate_by_arrival,
    extract_fix_columns,
)
from dealtape.operators.frames import union_all
from dealtape.operators.trade_tables import open_bookings
from dealtape.schemas import ARRIVAL_ORDER
from dealtape.storage import materialize

BUY = "1"


def _deduplicated_fills(reports: DataFrame) -> DataFrame:
    return deduplicate_by_arrival(reports, "exec_id").filter("exec_type = 'F'")


def fills(envelopes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per fill with the given fields, keeping the first arrival per `exec_id`."""
    reports = extract_fix_columns(
        envelopes, ["exec_id", "exec_type", *fields], [EXECUTION_REPORT]
    )
    return _deduplicated_fills(reports)


def execution_bars(envelopes: DataFrame) -> DataFrame:
    """Compute OHLCV bars and VWAP per symbol and execution hour."""
    valid_fills = (
        fills(envelopes, ["symbol", "transacted_at", "fill_quantity", "fill_price"])
        .filter("symbol != '' AND transacted_at IS NOT NULL")
        .filter("fill_quantity > 0 AND fill_price IS NOT NULL")
        .withColumn("hour_start", time_bucket_start(F.col("transacted_at"), HOUR))
    )
    sort_key = F.struct("transacted_at", "exec_id")
    turnover = F.expr("sum(double(fill_quantity) * double(fill_price))")
    return valid_fills.groupBy("symbol", "hour_start").agg(
        F.min_by("fill_price", sort_key).alias("open_price"),
        F.max("fill_price").alias("high_price"),
        F.min("fill_price").alias("low_price"),
        F.max_by("fill_price", sort_key).alias("close_price"),
        F.count("*").alias("fills"),
        total("fill_quantity").alias("volume"),
        (turnover / F.sum("fill_quantity").cast("double")).alias("vwap"),
    )


def fills_against_quotes(
    envelopes: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """Match each fill to the latest quote for its symbol, if at most `max_age_seconds` old.

    This as-of join is implemented as a union: fills and quotes form one timeline per symbol, with
    quotes first on timestamp ties, and the latest quote is forward-filled.
    """
    fill_fields = ["exec_id", "exec_type", "side", "fill_price"]
    fields = ["symbol", "transacted_at", "quote_id", "bid", "offer", *fill_fields]
    messages = materialize(
        extract_fix_columns(envelopes, fields, [EXECUTION_REPORT, QUOTE]), "prices"
    )
    is_fill = F.col("msg_type") == EXECUTION_REPORT
    mid = F.expr("(bid + offer) * 0.5 AS mid")
    quote = F.struct("transacted_at", *ARRIVAL_ORDER, "quote_id", mid)
    timeline = (
        union_all(
            _deduplicated_fills(messages.filter(is_fill)).filter(
                F.isnotnull("fill_price")
            ),
            messages.filter(~is_fill & F.isnotnull("bid") & F.isnotnull("offer")),
        )
        .filter("symbol != '' AND transacted_at IS NOT NULL")
        .withColumns({"is_fill": is_fill, "quote": F.when(~is_fill, quote)})
        .select(
            "symbol", "transacted_at", "is_fill", *ARRIVAL_ORDER, *fill_fields, "quote"
        )
    )
    order_by = ["transacted_at", "is_fill", *ARRIVAL_ORDER]
    measures = {"latest": ordered.running_max("quote")}
    forward_filled = ordered.with_window_measures(
        timeline, ["symbol"], order_by, measures
    )
    is_fresh = F.col("latest.transacted_at") >= F.col(
        "transacted_at"
    ) - interval_seconds(max_age_seconds)
    fills_with_quotes = forward_filled.filter("is_fill").withColumn(
        "quote", F.when(is_fresh, F.col("latest"))
    )
    return fills_with_quotes.selectExpr(
        "exec_id",
        "symbol",
        "transacted_at AS filled_at",
        "fill_price AS price",
        "quote.quote_id",
        "quote.transacted_at AS quoted_at",
        "cast(quote.mid AS decimal(20,7)) AS mid",
        f"cast(if(side = '{BUY}', 1, -1) * (fill_price - quote.mid) AS decimal(20,7)) AS slippage",
    )


def running_positions(envelopes: DataFrame) -> DataFrame:
    """Compute the net position per client and symbol after each fill, in execution order."""
    signed_fills = (
        fills(envelopes, ["target", "symbol", "transacted_at", "side", "fill_quantity"])
        .filter(
            "target != '' AND symbol != '' AND transacted_at IS NOT NULL AND fill_quantity > 0"
        )
        .selectExpr(
            "exec_id",
            "target AS client",
            "symbol",
            "transacted_at AS filled_at",
            f"if(side = '{BUY}', fill_quantity, -fill_quantity) AS signed_quantity",
        )
    )
    measures = {"net_position": ordered.running_sum("signed_quantity")}
    positions = ordered.with_window_measures(
        signed_fills, ["client", "symbol"], ["filled_at", "exec_id"], measures
    )
    return positions.withColumn("net_position", F.col("net_position").cast(TOTAL_TYPE))


def match_fills_to_bookings(envelopes: DataFrame) -> DataFrame:
    """Reconcile fills with open bookings, returning a status per execution id on either side."""
    fill_rows = fills(envelopes, ["fill_quantity"]).selectExpr(
        "exec_id", "fill_quantity", "true AS is_fill"
    )
    booking_rows = (
        open_bookings(envelopes, ["exec_ref", "notional"])
        .filter(F.isnotnull("exec_ref"))
        .selectExpr("exec_ref AS exec_id", "notional", "false AS is_fill")
    )
    status = (
        F.when(~F.col("has_fill"), "no_fill")
        .when(F.col("bookings") == 0, "not_booked")
        .when(F.col("bookings") > 1, "booked_twice")
        .when(F.col("fill_quantity") == F.col("booked_notional"), "matched")
        .otherwise("amount_differs")
    )
    return (
        union_all(fill_rows, booking_rows)
        .groupBy("exec_id")
        .agg(
            F.max("fill_quantity").alias("fill_quantity"),
            F.expr("count_if(NOT is_fill) AS bookings"),
            F.sum("notional").cast(TOTAL_TYPE).alias("booked_notional"),
            F.bool_or("is_fill").alias("has_fill"),
        )
        .withColumn("status", status)
        .drop("has_fill")
    )
