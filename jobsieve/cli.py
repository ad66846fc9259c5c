"""CLI with one subcommand per job, plus ``follow``, ``land``, ``deliver`` and ``expirable``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pkgutil import resolve_name
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from jobsieve.catalog import STREAMS, jobs
from jobsieve.plans.history import history_table, read_history
from jobsieve.plans.publishing import export_to_database, export_to_endpoint
from jobsieve.reporting import log
from jobsieve.session import build_session, interruptible
from jobsieve.settings import MAX_BATCH_BYTES
from jobsieve.sinks.delivery import DIALECTS, BulkEndpoint
from jobsieve.sinks.tables import SnapshotTable
from jobsieve.sources.files import read_log_files, read_workflow_files
from jobsieve.sources.landed import table_location
from jobsieve.workspace import output_folder, scratch_scope

FILE_READERS = {"candidate_configs": read_workflow_files, "log_lines": read_log_files}

# By default, models are evaluated on the most recent days and trained on all earlier data.
DEFAULT_HOLDOUT_PERIOD = timedelta(days=4)

_ARGUMENT_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [*inspect.signature(job).parameters.values()][1:]


def _add_job_options(subparser: ArgumentParser, job: Callable) -> None:
    """Add an option per job parameter; ``now`` and ``split`` defaults use the current time."""
    time_defaults = {"now": _utc_now(), "split": _utc_now() - DEFAULT_HOLDOUT_PERIOD}
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        parameter_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.name in ("data_dir", "out_dir"):
            subparser.add_argument(flag, required=True)
        elif parameter_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            subparser.add_argument(
                flag,
                type=_ARGUMENT_PARSERS.get(parameter_type, parameter_type),
                default=time_defaults.get(parameter.name, parameter.default),
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save", metavar="DIR", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="else print these"
    )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: Namespace
) -> None:
    result_df = job(
        spark, **{p.name: getattr(options, p.name) for p in _get_job_parameters(job)}
    )
    if options.save:
        result_df.write.parquet(options.save)
    elif options.show:
        result_df.show(options.show)


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on files as they arrive in a feed directory."""
    job_class = next(stream for stream in STREAMS if stream.name == options.stream)
    job = job_class(output_folder(spark, options.out_dir))
    job.start(
        options.feed_dir, options.every, MAX_BATCH_BYTES.number()
    ).awaitTermination()


def _ingest_files(spark: SparkSession, options: Namespace) -> None:
    """Ingest YAML workflows or log files into a landed table, which must not already exist."""
    df = FILE_READERS[options.table](spark, options.files)
    df.write.parquet(table_location(spark, options.data_dir, options.table).path)


def _publish_jobs(spark: SparkSession, options: Namespace) -> None:
    """Publish jobs from the history table to the backend's bulk endpoint or database."""
    history = read_history(output_folder(spark, options.out_dir), options.data_dir)
    if options.url:
        export_to_endpoint(
            history, BulkEndpoint(options.url, options.headers), options.out_dir
        )
    else:
        export_to_database(
            history, options.connect, options.dialect, _utc_now(), options.out_dir
        )


def _list_expirable_versions(spark: SparkSession, options: Namespace) -> None:
    """Print the paths of old table versions that the retained versions no longer depend on."""
    output_dir = output_folder(spark, options.out_dir)
    history = history_table(output_dir)
    for folder in (output_dir / name for name in output_dir.names()):
        table = history if folder == history.folder else SnapshotTable(folder)
        for version in table.expirable(options.keep):
            print(version.path)


def build_parser() -> ArgumentParser:
    """Build the argument parser; parsed options expose the command handler as ``run``."""
    parser = ArgumentParser(
        prog="jobsieve", description="Spark jobs on landed job-board data."
    )
    parser.add_argument(
        "--master", help="default: as given to spark-submit, else local"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        description = inspect.getdoc(doc_source or handler).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    follow_parser = add_command("follow", _run_streaming_job)
    follow_parser.add_argument("stream", choices=[stream.name for stream in STREAMS])
    follow_parser.add_argument("--feed-dir", required=True)
    follow_parser.add_argument("--out-dir", required=True)
    follow_parser.add_argument(
        "--every", help="such as '1 minute'; default: stop once caught up"
    )

    land_parser = add_command("land", _ingest_files)
    land_parser.add_argument("table", choices=FILE_READERS)
    land_parser.add_argument(
        "--files", required=True, help="a file, a folder or a pattern"
    )
    land_parser.add_argument("--data-dir", required=True)

    deliver_parser = add_command("deliver", _publish_jobs)
    deliver_parser.add_argument("--data-dir", required=True)
    deliver_parser.add_argument("--out-dir", required=True)
    callable_kwargs = {"type": resolve_name, "metavar": "MODULE:FUNCTION"}
    destination_group = deliver_parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--url", help="the endpoint for positions")
    destination_group.add_argument(
        "--connect", help="opens a DB-API connection", **callable_kwargs
    )
    deliver_parser.add_argument(
        "--headers", default=dict, help="gives the HTTP headers", **callable_kwargs
    )
    deliver_parser.add_argument("--dialect", choices=DIALECTS, default="mysql")

    expirable_parser = add_command("expirable", _list_expirable_versions)
    expirable_parser.add_argument("--out-dir", required=True)
    expirable_parser.add_argument(
        "--keep", type=int, default=10, help="versions; default: %(default)s"
    )

    for name, job in jobs().items():
        _add_job_options(add_command(name, partial(_run_job, job), job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate tables."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)-7s message=%(message)s",
        datefmt="%Y-%m-%d %H:%M:%S",
    )
    log.setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(pair.split("=", 1) for pair in options.conf)
    )
    with scratch_scope(spark), interruptible(spark):
        options.run(spark, options)
