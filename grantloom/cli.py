"""Command-line interface for running scheduled jobs, streaming jobs and individual queries by name."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from grantloom.functions.links import LinkBases
from grantloom.jobs import baselines
from grantloom.jobs.calls_update import CallsOutput, Poll, run_calls_update
from grantloom.jobs.comparisons import run_comparisons
from grantloom.jobs.country_reports import ReportStyle, run_country_reports
from grantloom.jobs.file_run import run_from_files
from grantloom.jobs.sheets import write_sheets
from grantloom.jobs.summaries import run_summary_upkeep
from grantloom.plans import (
    calendars,
    calls,
    exports,
    funding,
    learning,
    network,
    quality,
    reports,
    streams,
)
from grantloom.session import build_session
from grantloom.sinks.folder import OutputFolder
from grantloom.sinks.formats import write_files
from grantloom.sources.landing import LandedTables, given_files
from grantloom.sources.tables import Tables
from grantloom.streaming.downloads import DownloadWatcher
from grantloom.streaming.following import STREAMS, follow


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in `grantloom.plans`, keyed by name."""
    return {
        name: query
        for module in (
            reports,
            funding,
            exports,
            calls,
            calendars,
            quality,
            network,
            learning,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("grantloom").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="grantloom", description="Research-funding analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    io_args = ArgumentParser(add_help=False)
    io_args.add_argument("--data", required=True, help="folder of the input tables")
    io_args.add_argument(
        "--output",
        required=True,
        help="folder for results and for what the next run reuses",
    )
    format_args = ArgumentParser(add_help=False, parents=[io_args])
    format_args.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    format_args.add_argument(
        "--links",
        nargs=3,
        metavar=("ORGANISATION", "PROJECT", "TOPIC"),
        help="link ids to these",
    )
    job_args = ArgumentParser(add_help=False, parents=[format_args])
    job_args.add_argument(
        "--downloads", help="read archives and feeds from files under this folder"
    )
    job_args.add_argument(
        "-n",
        "--new-only",
        action="store_true",
        help="publish nothing unless something is new",
    )
    job_args.add_argument(
        "-l",
        "--local",
        action="store_true",
        help="ignore downloads and work from what is stored",
    )
    country_args = ArgumentParser(add_help=False)
    country_args.add_argument(
        "tokens", nargs="*", help="country codes and names of country sets"
    )
    report_args = ArgumentParser(add_help=False, parents=[country_args])
    report_args.add_argument(
        "--run-date", type=date.fromisoformat, help="today by default"
    )
    report_args.add_argument(
        "--acronym-rows",
        action="store_true",
        help="list acronyms in rows, not in one cell",
    )
    trigger_args = ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        help='keep looking at this interval, such as "5 minutes", instead of once',
    )

    command = subparsers.add_parser(
        "reports",
        parents=[job_args, report_args],
        help="refresh the store and write the reports",
    )
    command.add_argument(
        "-f",
        "--force",
        action="store_true",
        help="reload exports that are not newer as well",
    )
    command.set_defaults(run=_run_reports)

    command = subparsers.add_parser(
        "watch",
        parents=[format_args, report_args, trigger_args],
        help="load landing exports, and report",
    )
    command.add_argument(
        "--downloads", required=True, help="folder in which the RSS and ZIP files land"
    )
    command.set_defaults(run=_run_watch)

    command = subparsers.add_parser(
        "follow",
        parents=[io_args, trigger_args],
        help="run streams on tables or on downloads",
    )
    command.add_argument("streams", nargs="+", choices=STREAMS)
    command.add_argument(
        "--downloads",
        help="read pages, archives and feeds as they land under this folder",
    )
    command.set_defaults(run=_run_follow)

    command = subparsers.add_parser(
        "upkeep",
        parents=[io_args, country_args],
        help="update two summaries week by week",
    )
    command.set_defaults(run=_run_upkeep)

    command = subparsers.add_parser(
        "calls", parents=[job_args], help="build and publish the catalogue of topics"
    )
    command.add_argument(
        "compare_file",
        nargs="?",
        help="workbook name, or snapshot date, to compare with",
    )
    command.add_argument(
        "-c",
        "--calendars",
        action="store_true",
        help="publish the deadline calendars too",
    )
    baseline_group = command.add_mutually_exclusive_group()
    baseline_group.add_argument(
        "--workbooks",
        help="compare with workbooks under this folder, not with snapshots",
    )
    baseline_group.add_argument(
        "--listing",
        action="store_true",
        help="compare with the files in catalogue_files",
    )
    command.set_defaults(run=_run_calls)

    command = subparsers.add_parser(
        "compare",
        parents=[format_args],
        help="a calls run on plain feed files and workbooks",
    )
    command.add_argument(
        "workbooks", nargs="*", help="paths of the catalogue workbooks to compare with"
    )
    command.add_argument(
        "--feed",
        nargs="+",
        help="JSON or JSON Lines files, or folders of pages; else feed_topics",
    )
    command.add_argument(
        "--run-date",
        "--polled-at",
        type=_instant,
        default=datetime.now(UTC),
        help="day or time",
    )
    command.add_argument(
        "-n",
        "--new-only",
        action="store_true",
        help="publish nothing unless a topic is new",
    )
    command.add_argument(
        "-c",
        "--calendars",
        action="store_true",
        help="publish the deadline calendars too",
    )
    command.set_defaults(run=_run_comparisons)

    command = subparsers.add_parser(
        "sheets",
        parents=[io_args, country_args],
        help="write reports and catalogue as CSV",
    )
    command.set_defaults(run=_run_sheets)

    command = subparsers.add_parser(
        "query", help="run one query and show or save its result"
    )
    command.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see the list command"
    )
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.add_argument(
        "--output",
        help="for a query that keeps tables: their folder, from which it resumes",
    )
    command.add_argument(
        "--save",
        help="write the result to this new folder instead of showing its first rows",
    )
    command.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    command.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_reports(options: Namespace) -> None:
    report_folder = run_country_reports(
        _build_tables(options),
        options.output,
        options.run_date or date.today(),
        options.tokens,
        new_only=options.new_only,
        local=options.local,
        force=options.force,
        style=_build_report_style(options),
    )
    _print_locations(report_folder)


def _run_watch(options: Namespace) -> None:
    paths = options.downloads, options.output
    watcher = DownloadWatcher(
        _build_tables(options),
        *paths,
        options.tokens,
        options.run_date,
        _build_report_style(options),
    )
    if options.every:
        watcher.start(processingTime=options.every).awaitTermination()
    else:
        _print_locations(watcher.catch_up())


def _run_follow(options: Namespace) -> None:
    for name, result_df in follow(
        _build_tables(options), options.output, options.streams, options.every
    ).items():
        print(name)
        result_df.show()


def _run_upkeep(options: Namespace) -> None:
    _print_locations(
        run_summary_upkeep(
            Tables(build_session(), options.data), options.output, options.tokens
        ).folder
    )


def _run_calls(options: Namespace) -> None:
    tables = _build_tables(options)
    output = CallsOutput(
        tables.spark, options.output, options.format, _build_link_bases(options)
    )
    if options.workbooks:
        baseline = baselines.saved_workbooks(
            tables.spark, options.workbooks, options.compare_file
        )
    elif options.listing:
        baseline = baselines.listed_files(
            tables["catalogue_files"], tables["feed_topics"], options.compare_file
        )
    else:
        baseline = baselines.latest_snapshot(output.snapshots, options.compare_file)
    flags = {
        "new_only": options.new_only,
        "local": options.local,
        "calendars": options.calendars,
    }
    run_calls_update(tables, baseline, output, **flags).show(truncate=False)


def _run_comparisons(options: Namespace) -> None:
    tables = Tables(build_session(), options.data)
    output = CallsOutput(
        tables.spark, options.output, options.format, _build_link_bases(options)
    )
    clusters_df = tables["call_clusters"]
    flags = {"new_only": options.new_only, "calendars": options.calendars}
    if options.feed:
        comparison_df = run_from_files(
            options.feed,
            options.workbooks,
            options.run_date,
            clusters_df,
            output,
            **flags,
        )
    else:
        files_df = given_files(tables.spark, options.workbooks).withColumnRenamed(
            "path", "file_id"
        )
        comparison_df = run_comparisons(
            files_df,
            Poll.from_topics(tables["feed_topics"]),
            clusters_df,
            output,
            **flags,
        )
    comparison_df.show(truncate=False)


def _run_sheets(options: Namespace) -> None:
    _print_locations(
        write_sheets(
            Tables(build_session(), options.data), options.tokens, options.output
        )
    )


def _run_query(options: Namespace) -> None:
    query = get_named_queries()[options.name]
    output_kwargs = {"output": options.output} if options.output else {}
    if output_kwargs and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} keeps no tables; use --save to write its result"
        )
    result_df = query(build_session(), options.data, **output_kwargs)
    if options.save:
        write_files(result_df, options.save, options.format)
    else:
        result_df.show()


def _list_queries(_options: Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _build_tables(options: Namespace) -> Tables:
    spark = build_session()
    return (
        LandedTables(spark, options.data, options.downloads)
        if options.downloads
        else Tables(spark, options.data)
    )


def _build_link_bases(options: Namespace) -> LinkBases | None:
    return LinkBases(*options.links) if options.links else None


def _build_report_style(options: Namespace) -> ReportStyle:
    return ReportStyle(options.format, _build_link_bases(options), options.acronym_rows)


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _print_locations(folder: OutputFolder | None) -> None:
    for name in folder.tables() if folder else []:
        print(*folder.locations(name))
