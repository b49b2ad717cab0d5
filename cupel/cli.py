"""Command-line interface. See ``python -m cupel --help``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from cupel.plans.refinery import refine, build_refineries
from cupel.plans.spec import SILVER, Configuration
from cupel.plans.suggest import build_draft_spec, suggest
from cupel.plans.verify import verify
from cupel.session import open_session
from cupel.shop import discover_jobs
from cupel.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command is _list_jobs:
        _list_jobs()
    else:
        options.command(open_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cupel", description="Refine raw tables on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refine_parser = add_command("refine", _refine)
    for command_parser in (
        refine_parser,
        add_command("verify", _verify),
        add_command("compact", _compact),
    ):
        command_parser.add_argument("config", help="the JSON configuration")
        command_parser.add_argument(
            "work_dir", help="the shared folder for tables and progress"
        )
        command_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a value for ${NAME}",
        )
    mode_group = refine_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--full-refresh", action="store_true", help="ignore earlier progress"
    )
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )

    suggest_parser = add_command("suggest", _suggest)
    suggest_parser.add_argument("table_name")
    suggest_parser.add_argument("path", help="a Parquet file or folder")

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the shop's tables")
    run_parser.add_argument(
        "--work-dir", help="a workspace to carry on in, for jobs that take one"
    )
    run_parser.add_argument("--output", help="write the result to this new folder")
    return parser


def _load_config(options: argparse.Namespace) -> Configuration:
    return Configuration.load(
        options.config, dict(pair.split("=", 1) for pair in options.set)
    )


def _refine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the configured tables."""
    workspace = Workspace(spark, options.work_dir)
    config = _load_config(options)
    if options.every:
        for refinery in build_refineries(workspace, config).values():
            refinery.start(options.every)
        spark.streams.awaitAnyTermination()
        return
    for name, refinery in refine(workspace, config, options.full_refresh).items():
        print(f"{name} is up to date in {workspace.root}. Its rules so far:")
        refinery.rule_totals().show(len(refinery.spec.expectations), truncate=False)


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the stored silver tables against their specs and sources."""
    for refinery in build_refineries(
        Workspace(spark, options.work_dir), _load_config(options)
    ).values():
        if SILVER in refinery.spec.outputs:
            verify(refinery.spec, refinery.read_source(), refinery.silver.read()).show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each silver table into a single batch and list the obsolete directories."""
    for refinery in build_refineries(
        Workspace(spark, options.work_dir), _load_config(options)
    ).values():
        for obsolete_dir in refinery.compact():
            print(obsolete_dir)


def _suggest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print a draft configuration for a new table."""
    draft_spec = build_draft_spec(
        options.table_name, suggest(spark.read.parquet(options.path))
    )
    print(
        json.dumps({"tables": [{**draft_spec, "bronze_path": options.path}]}, indent=2)
    )


def _list_jobs() -> None:
    """List the available shop jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:36}{job.__doc__.splitlines()[0]}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a shop job."""
    job = discover_jobs()[options.job]
    if options.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.job} takes no --work-dir")
        job = partial(job, work_dir=options.work_dir)
    result_df = job(spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
