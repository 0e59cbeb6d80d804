"""Command-line interface. Exits with 0 on success, 1 on failure and 2 on invalid arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
import warnings
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelift.errors import DataError, MigrationError, RunIncomplete
from tablelift.jobs.catalog import JOBS
from tablelift.operators.diff import summarize_table_changes
from tablelift.plans import relational
from tablelift.plans.journal import read_journal
from tablelift.plans.migration import migration_steps
from tablelift.plans.post import POST_STEPS
from tablelift.plans.pre import PRE_STEPS
from tablelift.plans.releases import Release
from tablelift.plans.runner import SnapshotTarget, migrate, open_for_steps, run_steps
from tablelift.plans.step import Step
from tablelift.reports.readiness import passes_preflight, run_preflight_checks
from tablelift.session import build_session
from tablelift.sources.connection import ENGINES, POSTGRESQL, Connection
from tablelift.sources.export import write_export
from tablelift.sources.jdbc import RelationalDatabase
from tablelift.sources.snapshots import SnapshotStore
from tablelift.streaming.defaults import merge_defaults, publish_defaults
from tablelift.streaming.feed import FileStreamSource
from tablelift.streaming.links import link_groups
from tablelift.streaming.views import blank_views
from tablelift.streaming.volume import count_edits
from tablelift.workspace import (
    materialize_with_aggregates,
    create_scratch_folder,
    write_table,
)

log = logging.getLogger("tablelift")

# A command-line option would expose the password in process lists and shell history.
PASSWORD_ENV_VAR = "PGPASSWORD"

_PREVIEW_ROWS = 100
_STREAMS_WITH_INPUT = {
    "merge-defaults": merge_defaults,
    "link-groups": link_groups,
    "blank-views": blank_views,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except MigrationError as error:
        log.error("%s", error)
        return 1
    return 0


def _cmd_migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    steps = _steps(options)
    migrate(
        spark, options.input, options.output, steps, count_changes=options.count_changes
    )


def _connect_database(
    spark: SparkSession, options: argparse.Namespace
) -> RelationalDatabase:
    connection = Connection(
        options.database,
        options.user,
        os.environ.get(PASSWORD_ENV_VAR),
        options.host,
        options.port,
        ENGINES[options.engine],
        options.connections,
    )
    return RelationalDatabase(spark, connection)


def _cmd_export_database(spark: SparkSession, options: argparse.Namespace) -> None:
    relational.export_database(_connect_database(spark, options), options.output)


def _cmd_migrate_database(spark: SparkSession, options: argparse.Namespace) -> None:
    server = _connect_database(spark, options)
    if options.in_place:
        relational.migrate_in_place(
            server, _steps(options), options.run_name or options.phase
        )
        return
    cutover_plan = relational.migrate_to_staging(
        server, _steps(options), options.staging_prefix
    )
    for table, staging_table in cutover_plan.swap.items():
        print(f"swap in {staging_table} for {table}")
    for table in cutover_plan.drop:
        print(f"drop {table}")


def _cmd_dry_run(spark: SparkSession, options: argparse.Namespace) -> None:
    steps = _steps(options)
    source_snapshot = open_for_steps(spark, options.input, steps)
    scratch_target = SnapshotTarget(source_snapshot, create_scratch_folder(spark).uri)
    try:
        run_steps(scratch_target, steps)
    finally:
        _show_report(
            summarize_table_changes(scratch_target.origin, scratch_target.state)
        )


def _cmd_preflight(spark: SparkSession, options: argparse.Namespace) -> None:
    findings_df = run_preflight_checks(
        open_for_steps(spark, options.input, migration_steps()).database
    )
    _show_report(findings_df.groupBy("finding", "blocking").count().orderBy("finding"))
    if not passes_preflight(findings_df):
        raise DataError("the migration must not start")
    print("the migration may start")


def _cmd_journal(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_report(read_journal(spark, options.input).orderBy("step_no", "table_name"))


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot = SnapshotStore(spark, options.input).read(options.snapshot, names=None)
    write_export(snapshot.database, options.output)


def _cmd_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    job_kwargs = dict(options.parameters)
    if options.output:
        job_kwargs["output"] = options.output
    _, _, *accepted_params = inspect.signature(job).parameters.values()
    unknown = sorted(job_kwargs.keys() - {param.name for param in accepted_params})
    if unknown:
        raise MigrationError(f"{options.name} takes no {', '.join(unknown)}")
    required = {param.name for param in accepted_params if param.default is param.empty}
    missing = sorted(
        required.union(getattr(job, "example_defaults", ())) - job_kwargs.keys()
    )
    if missing:
        raise MigrationError(f"{options.name} needs --set for {', '.join(missing)}")
    with warnings.catch_warnings():
        warnings.simplefilter("error", RunIncomplete)
        result_df = job(spark, options.input, **job_kwargs)
    if options.result:
        write_table(result_df, options.result)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_source = FileStreamSource(
        options.feed, options.files_per_batch, options.poll_every
    )
    if options.command in _STREAMS_WITH_INPUT:
        query = _STREAMS_WITH_INPUT[options.command](
            spark, options.input, stream_source, options.output
        )
    else:
        query = count_edits(spark, stream_source, options.output)
    query.awaitTermination()


def _cmd_publish_defaults(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_defaults(spark, options.output)


def _steps(options: argparse.Namespace) -> Sequence[Step]:
    if options.phase == "migration":
        return migration_steps(options.versions)
    if options.versions:
        raise MigrationError(f"the {options.phase} phase has no version steps")
    return PRE_STEPS if options.phase == "pre" else POST_STEPS


def _show_report(report_df: DataFrame) -> None:
    """Print all rows of a report. Reports are small: one row per step, table or finding type."""
    report_df, row_count = materialize_with_aggregates(
        report_df.coalesce(1), F.count("*")
    )
    report_df.show(row_count, truncate=False)


def _parse_version(text: str) -> str | Release | Step:
    if text.endswith(".json"):
        try:
            return Release.of(json.loads(Path(text).read_text()))
        except (OSError, ValueError, MigrationError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error
    if ":" not in text:
        return text
    try:
        resolved = pkgutil.resolve_name(text)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not isinstance(resolved, Step):
        raise argparse.ArgumentTypeError(f"{text} is not a step")
    return resolved


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _parse_text(value: str) -> str:
    if not value:
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _build_shared_option(*flags: str, **kwargs: object) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablelift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Command, help_text: str, *parents, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=parents,
            allow_abbrev=False,
        )
        subparser.set_defaults(
            run=handler, **{"phase": "migration", "versions": (), **defaults}
        )
        return subparser

    source = _build_shared_option(
        "--input", type=_parse_text, required=True, help="an export, or a run's output"
    )
    output = _build_shared_option(
        "--output", type=_parse_text, required=True, help="the folder to write to"
    )
    counts = _build_shared_option(
        "--count-changes", action="store_true", help="journal each step's row counts"
    )
    versions = _build_shared_option(
        "--versions",
        type=_parse_version,
        nargs="+",
        help="in order: names such as 11.0, releases as FILE.json, or steps as package.module:name",
    )
    add_command(
        "migrate",
        _cmd_migrate,
        "run or resume the whole migration",
        source,
        output,
        versions,
        counts,
    )
    add_command(
        "pre",
        _cmd_migrate,
        "prepare for the upgrade",
        source,
        output,
        counts,
        phase="pre",
    )
    add_command(
        "post",
        _cmd_migrate,
        "finish after the upgrade",
        source,
        output,
        counts,
        phase="post",
    )
    add_command(
        "rehearse",
        _cmd_dry_run,
        "count what the migration would change",
        source,
        versions,
    )
    add_command(
        "preflight", _cmd_preflight, "tell whether the migration may start", source
    )
    add_command("journal", _cmd_journal, "show the journal of a run", source)

    export_parser = add_command(
        "export", _cmd_export, "copy a snapshot to an export of its own", source, output
    )
    export_parser.add_argument(
        "--snapshot", type=int, help="its number; by default the latest"
    )

    _add_connection_options(
        add_command(
            "export-database", _cmd_export_database, "export through JDBC", output
        )
    )
    _add_database_options(
        add_command("database", _cmd_migrate_database, "migrate through JDBC", versions)
    )
    _add_job_options(
        add_command("job", _cmd_job, "run one of the ready-made jobs", source)
    )

    feed = _build_shared_option(
        "--feed",
        type=_parse_text,
        required=True,
        help="the folder in which files arrive",
    )
    feed.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    feed.add_argument(
        "--poll-every", help="such as '1 minute'; by default, catch up and end"
    )
    add_command(
        "merge-defaults",
        _cmd_stream,
        "merge arriving edits into the defaults",
        source,
        feed,
        output,
    )
    add_command(
        "publish-defaults",
        _cmd_publish_defaults,
        "make the merged edits the defaults",
        output,
    )
    add_command(
        "link-groups",
        _cmd_stream,
        "add group links as requests arrive",
        source,
        feed,
        output,
    )
    add_command(
        "blank-views", _cmd_stream, "migrate views as they arrive", source, feed, output
    )
    add_command(
        "count-edits", _cmd_stream, "count arriving edits per hour", feed, output
    )
    return parser


def _add_connection_options(parser: argparse.ArgumentParser) -> None:
    parser.epilog = (
        f"A password is taken from the environment variable {PASSWORD_ENV_VAR}."
    )
    parser.add_argument("--database", type=_parse_text, required=True)
    parser.add_argument("--user", type=_parse_text, required=True)
    parser.add_argument("--host")
    parser.add_argument("--port", type=int)
    parser.add_argument("--engine", choices=ENGINES, default=POSTGRESQL.name)
    parser.add_argument("--connections", type=int, default=Connection.max_connections)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    _add_connection_options(parser)
    parser.add_argument(
        "--phase", choices=["pre", "post", "migration"], default="migration"
    )
    parser.add_argument(
        "--staging-prefix", type=_parse_text, default=relational.STAGING_PREFIX
    )
    parser.add_argument(
        "--in-place", action="store_true", help="change the tables themselves"
    )
    parser.add_argument(
        "--run-name", help="the in-place run to resume; by default the phase"
    )


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser.add_argument("name", choices=JOBS, metavar="NAME")
    parser.add_argument("--output", help="where a job that writes puts its tables")
    parser.add_argument(
        "--result", help="write the result here instead of showing its first rows"
    )
    parser.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter of the job, such as share=0.01",
    )
