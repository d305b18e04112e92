"""Command-line interface: ``python -m claimloom <command> --warehouse <folder>``.

Commands that write data commit atomically. Failures exit with status 1.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimloom.functions.delimited import COMMA, NULL_MARKERS, RELEASE_CSV, FileFormat
from claimloom.operators import quality, scd2
from claimloom.plans import adopt, checks, formats, jobs, load, stage, views
from claimloom.session import build_session
from claimloom.settings import Settings
from claimloom.sources.extracts import PROVIDER_UPDATES
from claimloom.sources.landing import LandingFolder
from claimloom.sources.literals import create_literal_df
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import feeds
from claimloom.streaming.claims import watch_folder
from claimloom.streaming.sink import DEFAULT_STATE_PARTITIONS
from claimloom.tables import ALL_TABLES

log = logging.getLogger(__name__)

_TABLES = {table.name: table for table in ALL_TABLES}

Command = Callable[[Warehouse, Settings, argparse.Namespace], None]
Commands = dict[str, argparse.ArgumentParser]


class QualityCheckError(RuntimeError):
    """Raised when a quality check has status FAIL. The result is still logged."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    try:
        spark = build_session(options.master, dict(options.conf))
        settings = Settings.from_session(
            spark,
            warehouse=options.warehouse,
            run_date=options.run_date,
            reporting_year=options.reporting_year,
            quarantine=options.quarantine,
        )
        options.run(Warehouse(spark, settings.warehouse), settings, options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _build_warehouse(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Rebuild every layer from a landing folder of CSV files."""
    jobs.build_warehouse(
        warehouse.spark, settings, _get_landing_folder(warehouse, options)
    )


def _import_extracts(
    warehouse: Warehouse, _: Settings, options: argparse.Namespace
) -> None:
    """Bootstrap the warehouse from a folder of Parquet extracts."""
    adopt.import_extracts(warehouse, options.extracts, copy=adopt.TABLE_BY_EXTRACT)


def _define_format(
    warehouse: Warehouse, _: Settings, options: argparse.Namespace
) -> None:
    """Save a named file format for use with build, load and watch."""
    file_format = FileFormat(
        options.name, options.delimiter, options.header_lines, options.null_words
    )
    with warehouse.transaction() as tx:
        formats.save_format(tx, file_format)


def _get_landing_folder(
    warehouse: Warehouse, options: argparse.Namespace
) -> LandingFolder:
    base_format = formats.get_format(warehouse.snapshot(), options.format)
    file_format = replace(
        base_format, delimiter=options.delimiter or base_format.delimiter
    )
    return LandingFolder(warehouse.spark, options.landing, file_format)


def _load(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Incrementally load new CSV files into the raw table and run quality checks."""
    landing = _get_landing_folder(warehouse, options)
    post_load_hook = jobs.get_post_load_hook(options.then, settings)
    if options.replace:
        with warehouse.transaction() as tx:
            load_result = load.reload_folder(tx, landing)
            post_load_hook(tx, load_result.rows)
        report = load_result.report
    else:
        report = load.load_new_files(warehouse, landing, post_load_hook)
    _print_all_rows(
        report.orderBy("file_name").drop("table_name", "batch_id", "commit_no")
    )


def _print_all_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _watch(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Load, stage and check CSV files as a stream, processing each line exactly once."""
    post_load_hook = jobs.get_post_load_hook(options.then, settings)
    _run_stream(
        watch_folder(
            warehouse, _get_landing_folder(warehouse, options), post_load_hook
        ),
        options.every,
    )


def _stream_parquet(
    warehouse: Warehouse, _: Settings, options: argparse.Namespace
) -> None:
    """Run a streaming job on Parquet files as they arrive in a folder."""
    writer = feeds.FEEDS[options.job].follow(
        warehouse, options.folder, options.state_stores
    )
    _run_stream(writer, options.every)


def _run_stream(writer: DataStreamWriter, interval: str | None) -> None:
    (
        writer.trigger(processingTime=interval) if interval else writer
    ).start().awaitTermination()


def _withdraw_files(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Delete loaded files' rows from the raw table, staging and the reporting year's facts."""
    files_df = create_literal_df(
        warehouse.spark, "file_name string", zip(options.files)
    )
    jobs.retract_files(warehouse.spark, settings, files_df, reseed=options.reseed)


def _correct_prescribers(
    warehouse: Warehouse, _: Settings, options: argparse.Namespace
) -> None:
    """Correct staged prescribers manually or from an updates file; run merge to version them."""
    if (options.npi is None) == bool(options.values):
        raise ValueError("--npi and --set go together")
    with warehouse.transaction() as tx:
        if options.updates:
            updates_df = tx.spark.read.schema(PROVIDER_UPDATES.ddl).parquet(
                options.updates
            )
            stage.correct_from_updates(tx, updates_df)
        else:
            stage.correct_prescriber(tx, options.npi, **dict(options.values))


def _merge(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Merge existing staging data into the SCD2 provider dimension without restaging."""
    jobs.merge_staged(warehouse.spark, settings, options.rules)


def _refresh(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Restage the raw table, update the SCD2 provider dimension and reconcile row counts."""
    jobs.refresh(warehouse.spark, settings, options.rules)


def _load_year(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Load the raw release into the fact table as one reporting year, preserving other years."""
    jobs.load_year(warehouse.spark, settings, options.rules)


def _check(warehouse: Warehouse, _: Settings, options: argparse.Namespace) -> None:
    """Run the quality checks and append their results to the log."""
    with warehouse.transaction() as tx:
        results = checks.log_all_checks(tx)
    results.show(truncate=False)
    if options.gate and not results.filter(results.status == quality.FAIL).isEmpty():
        raise QualityCheckError("a quality check failed")


def _run_maintenance(
    warehouse: Warehouse, settings: Settings, options: argparse.Namespace
) -> None:
    """Run ad hoc maintenance tasks, such as repairs, in a single commit."""
    jobs.run_maintenance_tasks(warehouse.spark, settings, options.chores)


def _compact_table(
    warehouse: Warehouse, _: Settings, options: argparse.Namespace
) -> None:
    """Compact the small files left by appends, preserving the table's layout."""
    with warehouse.transaction() as tx:
        tx.rewrite(_TABLES[options.table])


def _run_sql(warehouse: Warehouse, _: Settings, options: argparse.Namespace) -> None:
    """Run Spark SQL against the tables and views with role-based masking applied."""
    views.register_tables_and_views(warehouse, options.role)
    result = warehouse.spark.sql(options.statement)
    if options.output:
        result.write.save(options.output, options.output_format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", help="root folder; default: spark.claimloom.warehouse"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    parser.add_argument(
        "--reporting-year", type=int, help="default: the year of the run"
    )
    parser.add_argument(
        "--master", help="Spark master; default: as spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_assignment,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    parser.set_defaults(quarantine=False)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    handlers: dict[str, Command] = {
        "build": _build_warehouse,
        "adopt": _import_extracts,
        "define-format": _define_format,
        "load": _load,
        "watch": _watch,
        "withdraw": _withdraw_files,
        "refresh": _refresh,
        "load-year": _load_year,
        "correct": _correct_prescribers,
        "merge": _merge,
        "check": _check,
        "run": _run_maintenance,
        "follow": _stream_parquet,
        "rewrite": _compact_table,
        "sql": _run_sql,
    }
    commands = {}
    for name, handler in handlers.items():
        commands[name] = subparsers.add_parser(
            name, parents=[_build_parent_parser()], help=handler.__doc__
        )
        commands[name].set_defaults(run=handler)
    for add_options in (
        _add_loading_options,
        _add_modelling_options,
        _add_other_options,
    ):
        add_options(commands)
    return parser


def _add_loading_options(commands: Commands) -> None:
    commands["adopt"].add_argument("extracts")
    add_format_arg = commands["define-format"].add_argument
    add_format_arg("name")
    add_format_arg(
        "--delimiter", default=COMMA, help="the character between two fields"
    )
    add_format_arg(
        "--header-lines",
        type=int,
        default=1,
        help="how many lines to skip in each file",
    )
    add_format_arg(
        "--null-words",
        nargs="*",
        default=NULL_MARKERS,
        help="the spellings of a missing value",
    )
    for name in ("build", "load", "watch"):
        add_arg = commands[name].add_argument
        add_arg("landing")
        add_arg(
            "--format", default=RELEASE_CSV.name, help="a name given to define-format"
        )
        add_arg("--delimiter", help="use this one instead of the format's")
    for name, default in {"load": "check", "watch": "stage"}.items():
        commands[name].add_argument(
            "--then",
            choices=jobs.POST_LOAD_PHASES,
            default=default,
            help="what each load goes on to do",
        )
    commands["load"].add_argument(
        "--replace",
        action="store_true",
        help="start a new release: write the raw table anew",
    )
    add_withdraw_arg = commands["withdraw"].add_argument
    add_withdraw_arg("files", nargs="+", help="names as in the load log")
    add_withdraw_arg(
        "--reseed",
        action="store_true",
        help="drop the provider history instead of merging",
    )


def _add_modelling_options(commands: Commands) -> None:
    for name in ("build", "load", "watch", "withdraw", "refresh", "load-year"):
        commands[name].add_argument(
            "--quarantine",
            action="store_true",
            help="set broken raw rows aside when staging",
        )
    for name in ("refresh", "load-year", "merge"):
        commands[name].add_argument(
            "--strict",
            dest="rules",
            action="store_const",
            const=scd2.STRICT_RULES,
            default=scd2.STANDARD_RULES,
            help="keep one current row per npi, see changes to null and close departed npis",
        )
    source_group = commands["correct"].add_mutually_exclusive_group(required=True)
    source_group.add_argument("--updates", help="Parquet files of prescriber updates")
    source_group.add_argument("--npi", type=int, help="the one prescriber to correct")
    commands["correct"].add_argument(
        "--set",
        dest="values",
        type=_parse_assignment,
        action="append",
        default=[],
        help="COLUMN=VALUE",
    )


def _add_other_options(commands: Commands) -> None:
    commands["check"].add_argument(
        "--gate", action="store_true", help="end with status 1 if a check fails"
    )
    commands["run"].add_argument("chores", nargs="+", choices=jobs.MAINTENANCE_TASKS)
    commands["rewrite"].add_argument("table", choices=_TABLES, metavar="table")
    add_follow_arg = commands["follow"].add_argument
    add_follow_arg("job", choices=feeds.FEEDS)
    add_follow_arg("folder")
    add_follow_arg(
        "--state-stores",
        type=int,
        default=DEFAULT_STATE_PARTITIONS,
        help="counts at the first start only",
    )
    for name in ("watch", "follow"):
        commands[name].add_argument(
            "--every", help="keep running at this interval, as '5 minutes'"
        )
    add_sql_arg = commands["sql"].add_argument
    add_sql_arg("statement")
    add_sql_arg("--role", help="default: none, which sees no names")
    add_sql_arg("--rows", type=int, default=20, help="how many rows to print")
    add_sql_arg("--output", help="write the whole result into this new folder instead")
    add_sql_arg(
        "--output-format", choices=("parquet", "csv", "json"), default="parquet"
    )
