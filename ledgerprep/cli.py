"""The command line: one subcommand per job. Each prints its counts and first rows as JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ledgerprep.plans import journal
from ledgerprep.plans.extracts import normalise_extracts
from ledgerprep.plans.keyed import apply_requests
from ledgerprep.plans.remediation import remediate
from ledgerprep.plans.results import JobResult
from ledgerprep.session import build_session
from ledgerprep.sources.csv_files import read_extract_files
from ledgerprep.sources.outputs import to_json_records
from ledgerprep.sources.workspace import discard_work_tables

_PREVIEW_ROWS = 5


def _normalize_extract_files(
    spark: SparkSession, input_path: str, output_dir: str, **options
) -> JobResult:
    """Conform and clean CSV files that each have their own header into one Parquet table."""
    return normalise_extracts(
        read_extract_files(spark, input_path), output_dir, **options
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _create_options_parser() -> argparse.ArgumentParser:
    """Create a parent parser that omits unset options, so each job's own defaults apply."""
    return argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)


def _build_parser() -> argparse.ArgumentParser:
    csv, dates, numbers, matching, limit, columns, modes = (
        _create_options_parser() for _ in range(7)
    )
    dummy_date = _create_options_parser()
    keyed = _create_options_parser()
    export = _create_options_parser()
    csv.add_argument(
        "--csv-option",
        dest="csv_options",
        action="append",
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="an option of Spark's CSV reader; may be repeated",
    )
    export.add_argument(
        "--compression",
        metavar="CODEC",
        help="of the records: none, gzip, or auto (the default), which gzips if the input is large",
    )
    dates.add_argument(
        "--default-date",
        type=date.fromisoformat,
        help="supplies the parts that a date leaves out",
    )
    dates.add_argument(
        "--no-fuzzy",
        dest="fuzzy",
        action="store_false",
        help="read only the known date layouts",
    )
    numbers.add_argument("--decimals", type=int, help="digits after the point")
    numbers.add_argument(
        "--padding", type=int, help="width to which integers are zero-padded"
    )
    numbers.add_argument(
        "--no-separators",
        dest="separators",
        action="store_false",
        help="no thousands commas",
    )
    matching.add_argument(
        "--threshold", type=float, help="least score at which a header matches"
    )
    limit.add_argument("-n", type=int, help="number of lines")
    columns.add_argument("--floats", dest="float_columns", nargs="+", metavar="COLUMN")
    columns.add_argument(
        "--integers", dest="integer_columns", nargs="+", metavar="COLUMN"
    )
    modes.add_argument("--mode", choices=["auto", "flag", "strict"])
    modes.add_argument(
        "--required", nargs="+", metavar="COLUMN", help="for strict mode"
    )
    dummy_date.add_argument(
        "--dummy-date", type=date.fromisoformat, help="marks lines without any date"
    )
    keyed.add_argument("--keys", nargs="+", metavar="COLUMN", required=True)
    keyed.add_argument("--values", nargs="+", metavar="COLUMN", required=True)
    keyed.add_argument(
        "--table", dest="table_path", help="the table to start from, else none"
    )
    keyed.add_argument("--request-id", metavar="COLUMN", help="identifies a request")
    keyed.add_argument("--requested-at", metavar="COLUMN", help="orders the requests")

    parser = argparse.ArgumentParser(prog="ledgerprep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[..., JobResult], *options: argparse.ArgumentParser
    ) -> None:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, parents=options, help=summary, description=summary
        )
        command.add_argument("input_path", help="a file, a folder or a pattern")
        command.add_argument("output_dir", help="a folder that holds no earlier output")
        command.set_defaults(job=job)

    add_command("preview", journal.preview, csv, limit)
    add_command("format-dates", journal.format_dates, csv, export, dates)
    add_command("handle-missing", journal.handle_missing, csv, export)
    add_command("format-numbers", journal.format_numbers, csv, export, columns, numbers)
    add_command("empty-rows", journal.handle_empty_rows, csv, export, modes)
    add_command("normalise", journal.normalise, csv, export, matching, dates, numbers)
    add_command("normalise-extracts", _normalize_extract_files, matching, dates)
    add_command("remediate", remediate, dummy_date)
    add_command("apply-requests", apply_requests, keyed)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    if "csv_options" in args:
        args["csv_options"] = dict(args["csv_options"])
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger("ledgerprep").setLevel(logging.INFO)

    job = args.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = job(spark, **args)
    finally:
        discard_work_tables(spark)
    preview_rows = to_json_records(result.rows).take(args.get("n", _PREVIEW_ROWS))
    rows = [json.loads(row.record) for row in preview_rows]
    print(
        json.dumps(
            {"counts": result.counts, "reports": list(result.reports), "rows": rows}
        )
    )
