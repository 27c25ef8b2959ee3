"""Command-line interface. See `python -m dealtape --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from dealtape import loads
from dealtape.operators.normalize import ValidationRules
from dealtape.options import QUEUE, TOPIC, IngestOptions, Pace
from dealtape.plans.catalog import jobs
from dealtape.schemas import TABLE_SCHEMAS
from dealtape.session import build_session
from dealtape.sinks.bulk import http_sender
from dealtape.sinks.outputs import Outputs
from dealtape.sources.envelopes import MESSAGE_KINDS, union_feeds
from dealtape.sources.tables import (
    feed_routes,
    read_queue_envelopes,
    read_topic_envelopes,
)
from dealtape.streaming.ingest import run_ingest
from dealtape.streaming.relay import RelayServices, start_relay
from dealtape.streaming.runner import await_queries
from dealtape.streaming.service import Service

_FEATURE_FLAGS = {
    "normalize": "validate and convert messages; without it the source is only drained",
    "tables": "write the FIX table and the trade table",
    "archive": "keep every accepted payload",
    "index": "write search documents",
    "republish": "write outbound messages",
    "inline-raw": "add the payload, without commas and line breaks, to table rows",
    "keep-payloads": "add the payload and its XML form to Parquet table rows",
    "compress": "compress outbound messages",
    "verify-checksum": "reject FIX messages whose checksum is wrong",
    "full-values": "keep STV values whole in the XML form instead of cutting them at a `=`",
}

# Arguments that the `run` subcommand passes through to the job unchanged.
_JOB_OPTIONS = ("output", "stored", "days", "searches", "cutoff")


def _options_from_args(kind: type, arguments: argparse.Namespace, **overrides):
    """Build an options dataclass from the CLI arguments; unset fields keep their defaults."""
    values = {
        field.name: getattr(arguments, field.name, None) for field in fields(kind)
    }
    return kind(
        **{
            **{name: value for name, value in values.items() if value is not None},
            **overrides,
        }
    )


def _build_ingest_options(arguments: argparse.Namespace) -> IngestOptions:
    paths_override = {"paths": None} if getattr(arguments, "all_feeds", False) else {}
    return _options_from_args(
        IngestOptions,
        arguments,
        pace=_options_from_args(Pace, arguments),
        rules=_options_from_args(ValidationRules, arguments),
        partitions=dict(arguments.partitions),
        **paths_override,
    )


def _read_routes(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | None:
    return arguments.routes and spark.read.schema(TABLE_SCHEMAS["feed_routes"]).parquet(
        arguments.routes
    )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _build_ingest_options(arguments)
    routes = _read_routes(spark, arguments)
    send_bulk = http_sender(arguments.search_url) if arguments.search_url else None
    settings = dict(arguments.kafka)
    services = _options_from_args(
        RelayServices, arguments, send_bulk=send_bulk, kafka_settings=settings
    )
    if arguments.source and services == RelayServices():
        run_ingest(spark, arguments.source, arguments.output, options, routes)
        return
    query, _ = start_relay(
        spark, arguments.source, arguments.output, options, services, routes
    )
    await_queries(query)


def _run_service(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = _build_ingest_options(arguments)
    routes = _read_routes(spark, arguments)
    Service(
        spark, arguments.source, arguments.output, options, routes
    ).wait().status().show(100)


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    data_dir = arguments.data_dir
    history = union_feeds(
        read_queue_envelopes(spark, data_dir), read_topic_envelopes(spark, data_dir)
    )
    routes = feed_routes(spark, data_dir)
    outputs = Outputs(spark, arguments.output, _build_ingest_options(arguments), routes)
    loads.backfill(history, outputs, arguments.days)


def _run_replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    outputs = Outputs(
        spark,
        arguments.output,
        _build_ingest_options(arguments),
        _read_routes(spark, arguments),
    )
    replay_results = loads.replay_quarantine(outputs)
    replay_results.groupBy("first_reason", "reason").count().show(100, truncate=False)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    batch_limits = _options_from_args(Pace, arguments)
    job_options = {name: getattr(arguments, name, None) for name in _JOB_OPTIONS}
    job_options["pace"] = batch_limits != Pace() and batch_limits
    job_kwargs = {name: value for name, value in job_options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _parse_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    return name, value


def _parse_stage_tasks(text: str) -> tuple[str, int]:
    stage, tasks = _parse_setting(text)
    return stage, int(tasks)


def _output_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", required=True, help="the root folder of all outputs"
    )
    for name, help_text in _FEATURE_FLAGS.items():
        parser.add_argument(
            f"--{name}", action=argparse.BooleanOptionalAction, help=help_text
        )
    parser.add_argument(
        "--republish-to", choices=(QUEUE, TOPIC), help="default: as it was read"
    )
    parser.add_argument("--output-topic")
    parser.add_argument("--table-format", choices=("parquet", "text"))
    parser.add_argument("--records-per-file", type=int)
    parser.add_argument(
        "--partitions",
        type=_parse_stage_tasks,
        nargs="+",
        default=[],
        metavar="STAGE=TASKS",
    )
    return parser


def _rate_limit_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every-seconds", type=float, help="keep running, at this interval"
    )
    for limit in ("files-per-batch", "bytes-per-batch", "records-per-batch"):
        parser.add_argument(f"--{limit}", type=int)
    return parser


def _route_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--routes", help="a table of each feed's path and output queue")
    return parser


def _source_arguments() -> argparse.ArgumentParser:
    parents = [_output_arguments(), _rate_limit_arguments(), _route_arguments()]
    parser = argparse.ArgumentParser(add_help=False, parents=parents)
    parser.add_argument("--name", help="names the job's progress; keep it on restart")
    parser.add_argument("--transport", choices=(QUEUE, TOPIC))
    parser.add_argument(
        "--decoder", choices=MESSAGE_KINDS, help="what the messages are"
    )
    parser.add_argument(
        "--paths", type=int, help="read the feeds routed to paths 1 to this"
    )
    parser.add_argument(
        "--all-feeds", action="store_true", help="read unrouted feeds too"
    )
    return parser


def _day_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--day", dest="days", type=date.fromisoformat, action="append", default=[]
    )
    return parser


def _result_arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_day_arguments()])
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealtape")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command(
        "ingest", _run_ingest, "stream messages into the sinks", _source_arguments()
    )
    ingest.add_argument("--source", help="the folder in which messages land")
    ingest.add_argument("--bulk-size", type=int)
    for option in ("kafka-servers", "input-topic", "search-url"):
        ingest.add_argument(f"--{option}")
    ingest.add_argument(
        "--kafka", type=_parse_setting, nargs="+", default=[], metavar="SETTING=VALUE"
    )
    ingest.add_argument(
        "--publish",
        type=resolve_name,
        metavar="MODULE:FUNCTION",
        help="your own broker client",
    )

    service = add_command(
        "service", _run_service, "ingest, archive and monitor", _source_arguments()
    )
    service.add_argument(
        "--source", required=True, help="the folder in which messages land"
    )
    service.set_defaults(archive=True)

    backfill_parents = (_output_arguments(), _day_arguments())
    add_command(
        "backfill", _run_backfill, "load history, day by day", *backfill_parents
    ).add_argument("data_dir")
    replay_parents = (_output_arguments(), _route_arguments())
    add_command("replay", _run_replay, "retry rejects, less strictly", *replay_parents)

    search = add_command(
        "search", _run_job, "count and fetch from stored outputs", _result_arguments()
    )
    search.add_argument(
        "data_dir", metavar="stored", help="an output root, or older stores"
    )
    search.add_argument("searches", nargs="+")
    search.set_defaults(job="search_stored_history")

    job_summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs().items()
    )
    help_options = {
        "epilog": "\n".join(job_summaries),
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    run_parents = (_result_arguments(), _rate_limit_arguments())
    run = add_command(
        "run", _run_job, "run a ready-made job", *run_parents, **help_options
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a lasting root for the job's outputs, state and progress"
    )
    run.add_argument("--stored", help="search this output root instead of the raw feed")
    run.add_argument(
        "--search", dest="searches", action="append", help="a free-form search"
    )
    run.add_argument("--cutoff", type=datetime.fromisoformat, help="the retention date")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("dealtape").setLevel(logging.INFO)
    arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
