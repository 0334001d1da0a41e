"""Reconcile creditors' ledgers with the agency's.

Exit status: 0 on success, 1 if a job failed, 2 for wrong usage, 3 if a stage yielded no rows.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from duetally.catalog import jobs
from duetally.errors import LedgerError, MissingInputError, require_choice
from duetally.plans.configured import configured_run
from duetally.plans.daily import RUNS, run_creditors
from duetally.plans.policy import STANDARD_POLICY
from duetally.plans.runs import Run
from duetally.plans.specs import read_policy, read_spec
from duetally.session import build_session
from duetally.sinks.versions import VersionedFolder
from duetally.sources.files import newest_file, read_ledger_files

log = logging.getLogger("duetally")

SUCCEEDED, FAILED, EMPTY_STAGE = 0, 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(args)
    except LedgerError as error:
        log.error("%s", error)
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    common_parser.add_argument("--output", required=True, help="folder to publish in")
    common_parser.add_argument(
        "--run-day", type=date.fromisoformat, default=date.today()
    )
    common_parser.add_argument(
        "--run-id", help="give a stopped run's id again to resume it"
    )
    common_parser.add_argument(
        "--policy", type=Path, help="JSON or YAML file of business settings"
    )
    common_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=PATTERN",
        help="take a table from the newest CSV or ZIP file that matches",
    )
    common_parser.add_argument(
        "--byte-order-mark", action="store_true", help="start CSV files with one"
    )
    common_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field of a CSV input holds a line break, which saves a scan",
    )
    common_parser.add_argument(
        "--key-buckets", type=int, help="store treatments in so many key buckets"
    )

    parser = argparse.ArgumentParser(prog="duetally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, common_parser)
    run_parser.add_argument(
        "creditors", nargs="*", help=f"any of {', '.join(RUNS)}; by default all"
    )
    run_parser.add_argument(
        "--stage", help="run only this stage, on the latest outputs of the others"
    )
    run_parser.add_argument(
        "--skip-extraction", action="store_true", help="use the latest extracts"
    )
    run_parser.add_argument(
        "--allow-empty", action="store_true", help="accept stages without rows"
    )

    job_parser = add_command("job", _cmd_run_job, common_parser)
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
    )

    add_command("configured", _cmd_run_spec, common_parser).add_argument(
        "spec", type=Path
    )
    add_command("check-spec", _cmd_check_spec).add_argument("spec", type=Path)
    add_command("jobs", _cmd_list_jobs)
    add_command("latest", _cmd_show_latest).add_argument(
        "folder", help="such as OUTPUT/builder/additions"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_job_parameter(text: str) -> object:
    """Parse a job parameter as JSON or an ISO date, falling back to the raw string."""
    with suppress(ValueError):
        return json.loads(text)
    with suppress(ValueError):
        return date.fromisoformat(text)
    return text


def _build_run_options(spark: SparkSession, given: argparse.Namespace) -> dict:
    multiline = not given.single_line
    tables = {
        name: read_ledger_files(spark, newest_file(spark, pattern), multiline=multiline)
        for name, pattern in given.table
    }
    return {
        "output_dir": given.output,
        "run_day": given.run_day,
        "run_id": given.run_id,
        "tables": tables,
        "policy": read_policy(given.policy) if given.policy else STANDARD_POLICY,
        "byte_order_mark": given.byte_order_mark,
        "multiline": multiline,
        "key_buckets": given.key_buckets,
    }


def _run(given: argparse.Namespace) -> int:
    """run the daily reconciliation of one, several or all creditors"""
    spark = build_session()
    run = Run(spark, given.input, **_build_run_options(spark, given))
    log.info("run %s of %s", run.id, run.day)
    creditors = given.creditors or RUNS
    summary = run_creditors(
        run, creditors, given.stage, given.skip_extraction
    ).collect()
    for row in summary:
        print(
            f"{row.stage}: {row.rows_out} rows, {row.rows_rejected} rejected, {row.total}"
        )
    empty_stages = [row.stage for row in summary if not row.rows_out]
    if empty_stages and not given.allow_empty:
        log.error("no rows came out of %s", ", ".join(empty_stages))
        return EMPTY_STAGE
    return SUCCEEDED


def _cmd_run_job(given: argparse.Namespace) -> int:
    """run any job by name and publish its result under results/"""
    jobs_by_name = jobs()
    require_choice("a job", given.name, jobs_by_name)
    spark = build_session()
    options = _build_run_options(spark, given)
    parameters = {name: _parse_job_parameter(value) for name, value in given.set}
    result_df = jobs_by_name[given.name](spark, given.input, **options, **parameters)
    with Run(spark, given.input, **options).output(f"results/{given.name}") as out:
        out.store(result_df).show(truncate=40)
    return SUCCEEDED


def _cmd_run_spec(given: argparse.Namespace) -> int:
    """run the reconciliation that a JSON or YAML specification describes"""
    spec = read_spec(given.spec)
    spark = build_session()
    configured_run(spark, given.input, spec, **_build_run_options(spark, given))
    return SUCCEEDED


def _cmd_check_spec(given: argparse.Namespace) -> int:
    """check a JSON or YAML specification without starting Spark"""
    print(f"{read_spec(given.spec)['name']}: valid")
    return SUCCEEDED


def _cmd_list_jobs(given: argparse.Namespace) -> int:
    """list the jobs and what each does"""
    for name, function in jobs().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")
    return SUCCEEDED


def _cmd_show_latest(given: argparse.Namespace) -> int:
    """show where an output's current files are, and its metrics"""
    version = VersionedFolder(build_session(), given.folder).latest()
    if version is None:
        raise MissingInputError(f"nothing is published in {given.folder}")
    print(
        json.dumps(
            {"folder": version.folder, **version.facts}, indent=2, ensure_ascii=False
        )
    )
    return SUCCEEDED
