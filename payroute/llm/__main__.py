"""Command-line interface: ``python -m payroute.llm JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from payroute.llm import queries
from payroute.plans.catalog import accepts_parameter, get_module_jobs
from payroute.runtime import SESSION_OPTIONS
from payroute.sources.outputs import OutputFolder


def main(arguments: Sequence[str] | None = None) -> None:
    jobs = get_module_jobs(queries)
    parser = argparse.ArgumentParser(
        prog="payroute.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--out", required=True, help="folder to write to")
    args = parser.parse_args(arguments)

    spark = (
        SparkSession.builder.appName(f"payroute {args.job}")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )
    job = jobs[args.job]
    if job is queries.pseudonymize_documents:
        queries.require_secret(spark)
    result_df = job(
        spark,
        args.data,
        **({"out_dir": args.out} if accepts_parameter(job, "out_dir") else {}),
    )
    OutputFolder(spark, args.out).table(f"{args.job}_result", result_df).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
