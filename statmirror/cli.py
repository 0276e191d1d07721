"""Command-line interface: `python -m statmirror {run,report,export,import,compact,job,jobs}`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from statmirror.defaults import HEADLINE_DIR
from statmirror.plans import (
    audits,
    full_run,
    ingest,
    listings,
    mirroring,
    models,
    population,
    quality,
    releases,
    report_steps,
    series,
    sync_steps,
)
from statmirror.session import build_session
from statmirror.sources.http import HttpClient
from statmirror.sources.mirror import ObjectStore
from statmirror.sources.plain_files import export_files, read_files
from statmirror.sources.reports import publish
from statmirror.sources.tables import SCHEMAS
from statmirror.sources.workspace import scratch_scope
from statmirror.streaming import jobs as streams

_JOB_MODULES = (
    full_run,
    mirroring,
    audits,
    listings,
    ingest,
    series,
    population,
    releases,
    quality,
    models,
    streams,
    sync_steps,
    report_steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _read_estimates(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        spark.read.schema(SCHEMAS["population_estimates"]).parquet(path)
        if path
        else None
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    settings = full_run.RunSettings(
        store_root=args.store,
        manifest_root=args.manifest,
        output_dir=args.output,
        base_url=args.base_url,
        api_url=args.api_url,
        dirs=tuple(args.dirs),
        client=HttpClient(user_agent=args.user_agent),
        connections=args.connections,
    )
    return full_run.run(spark, settings, _read_estimates(spark, args.estimates))


def _report(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    estimates_df = _read_estimates(spark, args.estimates)
    return full_run.report_from_store(spark, args.store, args.output, estimates_df)


def _export(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    exported_df = export_files(
        ObjectStore.existing(spark, args.store).read(), args.folder
    )
    return {"exported": exported_df.groupBy("verified").count()}


def _import(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    imported_df = ObjectStore(spark, args.store).upsert(read_files(spark, args.folder))
    return {"imported": imported_df.groupBy().count()}


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    for path in ObjectStore.existing(spark, args.store).reclaim():
        print(path)
    return {}


def _job(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    job = discover_jobs()[args.name]
    if "output_dir" in inspect.signature(job).parameters:
        return {args.name: job(spark, args.data_dir, args.output)}
    result_df = job(spark, args.data_dir)
    return {
        args.name: (
            publish(result_df, args.output, args.name) if args.output else result_df
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="statmirror")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    report_options = argparse.ArgumentParser(add_help=False)
    report_options.add_argument(
        "--store", required=True, help="root of the object store"
    )
    report_options.add_argument(
        "--output", required=True, help="folder for reports and receipts"
    )
    report_options.add_argument(
        "--estimates", help="Parquet table of year and estimate"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[report_options], help="sync, snapshot and report"
    )
    run_parser.add_argument(
        "--base-url", required=True, help="address that holds the directories"
    )
    run_parser.add_argument(
        "--api-url", required=True, help="address of the national population API"
    )
    run_parser.add_argument("--manifest", required=True, help="root of the manifest")
    run_parser.add_argument(
        "--dirs", nargs="+", default=[HEADLINE_DIR], help="directories to mirror"
    )
    run_parser.add_argument(
        "--connections", type=int, default=8, help="most requests in flight"
    )
    run_parser.add_argument("--user-agent", default=HttpClient.user_agent)
    run_parser.set_defaults(action=_run)

    report_parser = subparsers.add_parser(
        "report", parents=[report_options], help="report without syncing"
    )
    report_parser.set_defaults(action=_report)

    for name, handler, help_text in (
        ("export", _export, "write a store's objects to a new folder as plain files"),
        ("import", _import, "put a folder's plain files into a store"),
    ):
        transfer_parser = subparsers.add_parser(name, help=help_text)
        transfer_parser.add_argument(
            "--store", required=True, help="root of the object store"
        )
        transfer_parser.add_argument("folder")
        transfer_parser.set_defaults(action=handler)

    compact_parser = subparsers.add_parser(
        "compact",
        help="rewrite a store without its deleted objects; list the folders left unused",
    )
    compact_parser.add_argument(
        "--store", required=True, help="root of the object store"
    )
    compact_parser.set_defaults(action=_compact)

    job_parser = subparsers.add_parser(
        "job", help="run one job on a folder of input tables"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--output", help="folder for what the job writes")
    job_parser.set_defaults(action=_job)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its results."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:<26} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statmirror").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        for name, result_df in args.action(spark, args).items():
            print(name)
            result_df.show(truncate=60)
