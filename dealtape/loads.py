"""Batch ingestion: one-off loads, backfills by day, and replay of rejected messages."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealtape.functions.times import start_of_day
from dealtape.operators.normalize import RELAXED_RULES, ValidationRules
from dealtape.options import SINK_STAGES
from dealtape.schemas import PROVENANCE_COLUMNS
from dealtape.sinks.base import LOAD_COLUMN, FolderSink, derive_load_name
from dealtape.sinks.outputs import Outputs
from dealtape.sinks.rejects import rejected_envelopes
from dealtape.storage import has_partitions, materialize, stored

DAYS_PER_RUN = 7

_UNDATED_LOAD = "undated"


def _assign_loads(
    envelopes: DataFrame, prefix: str, load_name: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the envelopes with a `load` column added, and a DataFrame of the load names."""
    if load_name is not None:
        load_col = F.lit(f"{prefix}-{load_name}").alias(LOAD_COLUMN)
        return envelopes.withColumn(
            LOAD_COLUMN, load_col
        ), envelopes.sparkSession.range(1).select(load_col)
    with_file = envelopes.withColumn("input_file", F.input_file_name())
    file_loads = with_file.groupBy("input_file").agg(
        derive_load_name(prefix, *PROVENANCE_COLUMNS, "guid")
    )
    # Safe to broadcast: one row per file is no larger than the listing Spark uses to plan the scan.
    joined = with_file.join(F.broadcast(file_loads), "input_file", "left").drop(
        "input_file"
    )
    missing_load_error = F.raise_error(
        "the input's files changed while it was read; name the load instead"
    )
    return joined.withColumn(
        LOAD_COLUMN, F.coalesce(LOAD_COLUMN, missing_load_error)
    ), file_loads.select(LOAD_COLUMN)


def load_batch(
    envelopes: DataFrame,
    outputs: Outputs,
    load_name: str | None = None,
    keep_records: bool = False,
) -> DataFrame | None:
    """Write envelopes to the outputs. With `keep_records`, return all records with their payloads.

    By default each input file is one load, named deterministically from its deliveries. Reloading
    a file from any directory therefore overwrites its earlier load, while a new file is appended.
    If files can be rewritten with deliveries added or removed, pass an explicit `load_name` to
    overwrite the load by name.
    """
    assigned_envelopes, loads = _assign_loads(
        envelopes, outputs.options.name, load_name
    )
    records = outputs.records(assigned_envelopes, with_payload=keep_records)
    if keep_records:
        records = materialize(records, "records")
        outputs.replace(records, loads)
        return records
    if len(outputs.sinks) > 1:
        with stored(records, "records") as stored_records:
            outputs.replace(
                stored_records, stored_records.select(LOAD_COLUMN).distinct()
            )
    else:
        outputs.replace(records, loads)
    return None


def _arrived_on(day: date | None) -> Column:
    ingest_ts = F.col("ingest_ts")
    if day is None:
        return ingest_ts.isNull()
    return (ingest_ts >= start_of_day(day)) & (
        ingest_ts < start_of_day(day + timedelta(1))
    )


def backfill(
    envelopes: DataFrame,
    outputs: Outputs,
    days: Sequence[date] = (),
    days_per_run: int = DAYS_PER_RUN,
) -> None:
    """Backfill the full history, or only the given `days`, with one load per ingestion date.

    Reloading a day overwrites its previous output in every sink and leaves other days unchanged.
    Days are processed in batches of `days_per_run`. Each batch scans only the row groups that
    contain its days and releases its records before the next batch starts, so the working
    directory never holds the full history.
    """
    ingest_date = F.col("ingest_ts").cast("date")
    days = days or [
        day for (day,) in envelopes.select(ingest_date).distinct().collect()
    ]
    for batch_days in batched(sorted(days, key=str), days_per_run):
        batch_envelopes = envelopes.filter(reduce(or_, map(_arrived_on, batch_days)))
        assigned_envelopes = batch_envelopes.withColumn(
            LOAD_COLUMN, F.coalesce(ingest_date.cast("string"), F.lit(_UNDATED_LOAD))
        )
        load_names = F.explode(
            F.lit([str(day or _UNDATED_LOAD) for day in batch_days])
        ).alias(LOAD_COLUMN)
        with stored(outputs.records(assigned_envelopes), "records") as records:
            outputs.replace(records, outputs.spark.range(1).select(load_names))


def replay_quarantine(
    outputs: Outputs, rules: ValidationRules = RELAXED_RULES
) -> DataFrame:
    """Revalidate the reject table with `rules` and write newly accepted records to every sink.

    Returns the new validation results alongside each `first_reason`. Recovered records keep their
    original load. They are merged into each sink that lacks them before being removed from the
    reject table, so an interrupted or repeated replay never loses or duplicates a delivery.
    """
    spark, options = outputs.spark, outputs.options
    if options.table_format != "parquet":
        raise ValueError(
            "text tables don't say which deliveries they hold, so none can be merged"
        )
    for stage in set(SINK_STAGES) - set(options.stages):
        if any(has_partitions(spark, sink.path) for sink in outputs.folders[stage]):
            raise ValueError(
                f"the {stage} stage has run here, so a replay must have it on too"
            )

    rules = replace(rules, full_values=options.rules.full_values)
    revalidated = outputs.records(
        rejected_envelopes(outputs.rejects.read(spark)), rules=rules
    )
    results = materialize(revalidated, "verdicts")
    recovered = results.filter(F.isnull("reason"))
    if not recovered.isEmpty():
        outputs.for_each_sink(
            recovered, FolderSink.merge, set(options.stages) - {"rejects"}
        )
        affected_loads = recovered.select(LOAD_COLUMN).distinct()
        outputs.rejects.replace(
            results.join(affected_loads, LOAD_COLUMN, "left_semi"), affected_loads
        )
    return results
