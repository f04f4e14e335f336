"""Command-line interface: ``python -m payroute JOB --data DIR [--out DIR] [--settings FILE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from payroute.plans.catalog import accepts_parameter, discover_batch_jobs
from payroute.plans.inputs import read_router, read_schedule
from payroute.runtime import SESSION_OPTIONS
from payroute.settings import DEFAULTS, Settings
from payroute.sources.outputs import OutputFolder
from payroute.sources.tables import ATTEMPTS, REQUESTS, UPDATES, Table
from payroute.streaming.health import AttemptUpsertJob, ProviderHealthJob
from payroute.streaming.intake import AttemptIngestJob, RequestRoutingJob
from payroute.streaming.job import StreamJob
from payroute.streaming.purchases import RetryAdviceJob, SessionOutcomesJob


class StreamJobSpec(NamedTuple):
    """A streaming job, its source table, and a factory mapping (spark, data_dir, settings) to its extra arguments."""

    job: type[StreamJob]
    source: Table
    arguments: Callable[[SparkSession, str, Settings], tuple]


STREAM_JOBS = {
    "stream_ingest_attempts": StreamJobSpec(AttemptIngestJob, ATTEMPTS, lambda *_: ()),
    "stream_route_requests": StreamJobSpec(
        RequestRoutingJob, REQUESTS, lambda *args: (read_router(*args),)
    ),
    "stream_retry_routing": StreamJobSpec(
        RetryAdviceJob, ATTEMPTS, lambda *args: (read_router(*args),)
    ),
    "stream_session_outcomes": StreamJobSpec(
        SessionOutcomesJob,
        ATTEMPTS,
        lambda spark, data_dir, settings: (read_schedule(spark, data_dir), settings),
    ),
    "stream_provider_health": StreamJobSpec(
        ProviderHealthJob,
        ATTEMPTS,
        lambda spark, data_dir, _: (read_schedule(spark, data_dir),),
    ),
    "stream_apply_updates": StreamJobSpec(
        AttemptUpsertJob,
        UPDATES,
        lambda spark, data_dir, _: (ATTEMPTS.read(spark, data_dir),),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payroute", description="Payment-routing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_subcommand(
        name: str, job: object, out_required: bool
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=out_required, help="folder to write to"
        )
        subparser.add_argument(
            "--settings",
            type=_load_settings,
            default=DEFAULTS,
            help="JSON file of settings to override",
        )
        return subparser

    for name, job in discover_batch_jobs().items():
        subparser = add_subcommand(name, job, out_required=False)
        if accepts_parameter(job, "exports_dir"):
            subparser.add_argument(
                "--exports",
                help="folder of raw export files to read instead of the table of lines",
            )
    for name, spec in STREAM_JOBS.items():
        subparser = add_subcommand(name, spec.job, out_required=True)
        subparser.add_argument(
            "--inbox",
            required=True,
            help="folder into which Parquet files are delivered",
        )
        subparser.add_argument(
            "--files-per-delivery", type=int, help="most files to process at once"
        )
        subparser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '1 minute'",
        )
    return parser


def _load_settings(file: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(file).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job in STREAM_JOBS:
        job, source, build_job_args = STREAM_JOBS[args.job]
        stream_df = source.stream(spark, args.inbox, args.files_per_delivery)
        stream_job = job(
            spark, args.out, *build_job_args(spark, args.data, args.settings)
        )
        stream_job.start(stream_df, args.interval).awaitTermination()
        return

    job = discover_batch_jobs()[args.job]
    optional_kwargs = {
        "out_dir": args.out,
        "settings": args.settings,
        "exports_dir": getattr(args, "exports", None),
    }
    result_df = job(
        spark,
        args.data,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if accepts_parameter(job, name)
        },
    )
    if args.out:
        result_df = OutputFolder(spark, args.out).table(f"{args.job}_result", result_df)
    result_df.show(truncate=40)


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("payroute").setLevel(logging.INFO)
    run(
        SparkSession.builder.appName(f"payroute {args.job}")
        .config(map=SESSION_OPTIONS)
        .getOrCreate(),
        args,
    )
