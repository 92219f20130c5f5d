"""Command-line interface: ``python -m ledgerloom <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.core.ledger import Ledger, Source, StoredLedger
from ledgerloom.jobs import JOBS
from ledgerloom.marts.catalog import RefreshMode, Run
from ledgerloom.plans.build import build, get_row_counts
from ledgerloom.plans.erasure import Erasure
from ledgerloom.plans.layers import WarehouseError
from ledgerloom.plans.refresh import refresh, restate_retention
from ledgerloom.plans.tested_loads import load_and_test
from ledgerloom.quality.schema_tests import run_schema_tests
from ledgerloom.session import create_session
from ledgerloom.storage.tables import Warehouse


class UsageError(ValueError):
    """Raised when the options are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and exit with 0 on success, 1 on failure or 2 on a usage error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except UsageError as error:
        parser.error(str(error))
    except AnalysisException as error:
        print(str(error).strip().splitlines()[0], file=sys.stderr)
    except (ValueError, WarehouseError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
    return 1


def _build(options: argparse.Namespace) -> int:
    """Build all facts and marts from the raw tables, and run the schema tests."""
    warehouse = _open_warehouse(options)
    test_result = build(warehouse, options.source, options.run_time)
    _print_row_counts(warehouse)
    print(test_result)
    return int(options.strict and not test_result.passed)


def _refresh(options: argparse.Namespace) -> None:
    """Merge new batches into the fact tables and refresh the marts; safe to rerun."""
    warehouse = _open_warehouse(options)
    kwargs = {
        "with_batches": not options.without_batches,
        "mode": RefreshMode(options.marts),
    }
    refresh(warehouse, options.source, options.run_time, **kwargs)
    _print_row_counts(warehouse)


def _load(options: argparse.Namespace) -> int:
    """Merge and test each new batch of trades; fail if the last batch fails a test."""
    test_result = load_and_test(
        _open_warehouse(options), options.source, options.run_time
    )
    print(test_result)
    return int(not test_result.passed)


def _erase(options: argparse.Namespace) -> int:
    """Erase former users from the stored tables; fail if superseded files remain."""
    erasure = Erasure(_open_warehouse(options), options.source)
    for result in erasure.erase():
        print(f"{result.table_name:30}{result.erased_rows:15,} rows erased")
    if stale_paths := erasure.leftovers():
        print(
            "Remove these replaced folders to finish:",
            *stale_paths,
            sep="\n",
            file=sys.stderr,
        )
    return int(bool(stale_paths))


def _restate(options: argparse.Namespace) -> None:
    """Bring all stored retention cohorts up to date with the stored facts."""
    warehouse = _open_warehouse(options)
    context = Run(StoredLedger(warehouse, options.source), options.run_time)
    _write_or_show(restate_retention(warehouse, context), options)


def _test(options: argparse.Namespace) -> int:
    """Run the schema tests on raw or stored facts; fail if any test fails."""
    spark = _create_spark_session(options)
    test_result = run_schema_tests(Ledger.open(spark, _resolve_source(spark, options)))
    print(test_result)
    return int(not test_result.passed)


def _list(_: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for name, job in JOBS.items():
        print(f"{name:33}{_get_doc_summary(job)}")


def _run(options: argparse.Namespace) -> None:
    """Run a job and show or save its output."""
    job = JOBS[options.job]
    _, source_param, *job_params = inspect.signature(job).parameters.values()
    raw_args = dict(options.set) | (
        {"target": options.target} if options.target else {}
    )
    kwargs = {
        name: _parse_job_argument(job_params, name, text)
        for name, text in raw_args.items()
    }
    if options.facts and source_param.annotation is not Source:
        raise UsageError(
            f"{options.job} works on the raw tables and cannot read stored facts"
        )
    spark = _create_spark_session(options)
    _write_or_show(job(spark, _resolve_source(spark, options), **kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    warehouse = _open_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.query), options)


def _unused(options: argparse.Namespace) -> None:
    """List the paths that no current table references, for cleanup by a retention policy."""
    for table in _open_warehouse(options).tables().values():
        for path in table.unused_paths():
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    kv_spec = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    flag_spec = {"action": "store_true"}
    arg_specs = {
        "job": {
            "choices": JOBS,
            "metavar": "job",
            "help": "a name from the list command",
        },
        "query": {"help": "Spark SQL in which each table goes by its name"},
        "--source": {
            "required": True,
            "help": "folder of the raw tables, or catalog:DATABASE",
        },
        "--target": {"required": True, "help": "folder of the warehouse"},
        "--run-time": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "ISO time of the run, in UTC unless it has an offset (default: now)",
        },
        "--strict": {**flag_spec, "help": "exit with 1 if a schema test fails"},
        "--without-batches": {**flag_spec, "help": "load only the raw tables"},
        "--marts": {
            "choices": [mode.value for mode in RefreshMode],
            "default": RefreshMode.HIGH_WATER,
            "help": "merge from the newest stored cohort on (default), merge all dates, or replace",
        },
        "--facts": {
            "help": "a warehouse whose stored facts to read instead of the raw rows"
        },
        "--set": {**kv_spec, "help": "a parameter of the job"},
        "--output": {"help": "new folder to save the rows in, as Parquet"},
        "--rows": {
            "type": int,
            "default": 20,
            "help": "rows to show if they are not saved",
        },
        "--conf": {**kv_spec, "help": "a Spark setting"},
    }
    run_args = ["--source", "--target", "--run-time"]
    output_args = ["--output", "--rows"]
    commands = {
        _build: [*run_args, "--strict"],
        _refresh: [*run_args, "--without-batches", "--marts"],
        _load: run_args,
        _erase: ["--source", "--target"],
        _restate: [*run_args, *output_args],
        _test: ["--source", "--facts"],
        _list: [],
        _run: ["job", "--source", "--facts", "--set", *output_args],
        _sql: ["query", "--target", *output_args],
        _unused: ["--target"],
    }
    parser = argparse.ArgumentParser(
        "ledgerloom", description="Exchange warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        for name in [*arg_names, "--conf"]:
            subparser.add_argument(name, **arg_specs[name])
    subparsers.choices["run"].add_argument(
        "--target", help="folder for the tables that it stores"
    )
    return parser


def _parse_job_argument(
    parameters: Sequence[inspect.Parameter], name: str, text: str
) -> object:
    """Parse a job argument using the type of the parameter's default value."""
    parsers = {datetime: _instant, date: date.fromisoformat, int: int, float: float}
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if name not in defaults:
        raise UsageError(
            f"The job takes {', '.join(defaults) or 'no parameters'}, not {name}"
        )
    try:
        return parsers.get(type(defaults[name]), str)(text)
    except (ValueError, argparse.ArgumentTypeError) as error:
        raise UsageError(f"{name}: {error}") from error


def _instant(text: str) -> datetime:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected an ISO date or time, not {text}"
        ) from None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _create_spark_session(options: argparse.Namespace) -> SparkSession:
    return create_session(dict(options.conf))


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.facts:
        return StoredLedger(Warehouse(spark, options.facts), options.source)
    return options.source


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_spark_session(options), options.target)


def _print_row_counts(warehouse: Warehouse) -> None:
    for name, count in get_row_counts(warehouse).items():
        print(f"{name:30}{count:15,} rows")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)
