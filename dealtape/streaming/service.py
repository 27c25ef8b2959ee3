"""Ingestion, archiving and feed monitoring as a long-running service with one output root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealtape.operators.frames import union_all
from dealtape.options import IngestOptions, select_stages
from dealtape.sinks.outputs import Outputs
from dealtape.storage import materialize
from dealtape.streaming.ingest import (
    build_envelope_stream,
    create_receipts_sink,
    start_ingest,
)
from dealtape.streaming.monitors import ingest_rates, reject_rate_alerts
from dealtape.streaming.runner import await_queries

SERVICE_OPTIONS = select_stages("tables", "archive", name="service")


class Service:
    """One run of the service, ingesting data landed since the last run with the same `root`.

    Outputs, checkpoints and monitor state are all stored under `root`. The queries terminate once
    the available input is processed, unless `options.pace` sets a trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        root: str,
        options: IngestOptions = SERVICE_OPTIONS,
        routes: DataFrame | None = None,
    ) -> None:
        self.outputs = Outputs(spark, root, options, routes)
        self._received_before = materialize(self._received(), "received")
        envelopes = build_envelope_stream(self.outputs, input_path)
        self.rates = ingest_rates(envelopes, root, options.pace)
        self.alerts = reject_rate_alerts(
            envelopes, root, options.pace, rules=options.rules
        )
        self.queries = (
            start_ingest(self.outputs, input_path),
            self.rates.query,
            self.alerts.query,
        )

    def _received(self) -> DataFrame:
        receipts = create_receipts_sink(self.outputs).read(self.outputs.spark)
        return receipts.groupBy("feed").agg(F.sum("received").alias("received"))

    def wait(self) -> "Service":
        """Block until all queries terminate. If one fails, the others are stopped."""
        await_queries(*self.queries)
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def status(self) -> DataFrame:
        """Return, per feed, the rows `consumed` by this run and cumulative stats for all runs."""
        stage_by_metric = {
            "table_rows": "tables",
            "archive_rows": "archive",
            "rejected": "rejects",
        }
        df_by_metric = {
            name: self.outputs.read(stage) for name, stage in stage_by_metric.items()
        }
        metrics = union_all(
            self._received().selectExpr("feed", "received AS consumed"),
            self._received_before.selectExpr("feed", "-received AS consumed"),
            *(
                df.selectExpr("feed", f"1 AS {name}")
                for name, df in df_by_metric.items()
            ),
            self.rates.read().select("feed", "messages"),
            self.alerts.read().selectExpr("feed", "1 AS alerts"),
        )
        return metrics.groupBy("feed").agg(
            F.expr("coalesce(sum(consumed), 0) AS consumed"),
            *(F.count(name).alias(name) for name in stage_by_metric),
            F.count("messages").alias("active_minutes"),
            F.max("messages").alias("peak_messages"),
            F.count("alerts").alias("alerts"),
        )
