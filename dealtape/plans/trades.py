"""Jobs that analyze trades booked as STV or XML."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealtape.analytics import trades
from dealtape.sources.tables import read_queue_envelopes
from dealtape.storage import new_temp_path, write_table


def trade_blotter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current revision of every trade to a single typed table, and read it back."""
    blotter = trades.trade_blotter(read_queue_envelopes(spark, data_dir))
    return write_table(blotter, output or new_temp_path(spark, "blotter"))


def trade_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each trade's versions with their validity periods, and read them back."""
    history = trades.trade_version_history(read_queue_envelopes(spark, data_dir))
    return write_table(history, output or new_temp_path(spark, "history"))


def trade_amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property-level changes between consecutive revisions of each STV trade."""
    return trades.trade_amendment_changes(read_queue_envelopes(spark, data_dir))


def settlement_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net the cash flows of open STV trades by currency and settlement date."""
    return trades.settlement_ladder(read_queue_envelopes(spark, data_dir))


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gross notional of open STV trades per currency, counterparty and product."""
    return trades.counterparty_exposure(read_queue_envelopes(spark, data_dir))


def live_trades_by_day(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Count the active trades on each day of `year`, based on their start and end dates."""
    envelopes = read_queue_envelopes(spark, data_dir)
    return trades.live_trades_by_day(envelopes, date(year, 1, 1), date(year, 12, 31))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of STV trades with different ids that are likely duplicate bookings."""
    return trades.double_bookings(read_queue_envelopes(spark, data_dir))


def trade_lineage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each STV trade's descendants through rolls and novations."""
    return trades.trade_lineage_rollup(read_queue_envelopes(spark, data_dir))


def linked_trade_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group STV trades that are linked by shared collateral, directly or transitively."""
    return trades.linked_trade_groups(read_queue_envelopes(spark, data_dir))
