"""Jobs that analyze orders, quotes and fills in the FIX feed."""

from pyspark.sql import DataFrame, SparkSession

from dealtape.analytics import fills, orders
from dealtape.sources.tables import read_queue_envelopes


def fix_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence numbers with no valid message, so that resends can be requested."""
    return orders.fix_sequence_gaps(read_queue_envelopes(spark, data_dir))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's outcome from its execution reports."""
    return orders.order_lifecycle(read_queue_envelopes(spark, data_dir))


def order_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every replace or cancel request back to the original order."""
    return orders.order_chain_roots(read_queue_envelopes(spark, data_dir))


def quote_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each quote request to its quotes and the client's response."""
    return orders.quote_request_outcomes(read_queue_envelopes(spark, data_dir))


def execution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly price and volume bars per instrument."""
    return fills.execution_bars(read_queue_envelopes(spark, data_dir))


def fills_against_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fill's slippage against the prevailing quote at execution time."""
    return fills.fills_against_quotes(read_queue_envelopes(spark, data_dir))


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running position per client and instrument after each fill."""
    return fills.running_positions(read_queue_envelopes(spark, data_dir))


def match_fills_to_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbooked or double-booked fills, amount mismatches and bookings without a fill."""
    return fills.match_fills_to_bookings(read_queue_envelopes(spark, data_dir))
