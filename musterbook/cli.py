"""Audit staff absences with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from musterbook.catalog import named_queries
from musterbook.errors import ConcurrentWriteError, InputError
from musterbook.inputs import FILE_INPUTS, Inputs
from musterbook.jobs import (
    audit,
    drafts,
    exports,
    incremental,
    ingest,
    requests,
    review,
    typed_store,
)
from musterbook.period import Period
from musterbook.session import build_session
from musterbook.sinks.tables import GrowingTable, Table
from musterbook.sinks.workbooks import MAX_SHEET_ROWS
from musterbook.sources.delimited import DELIMITERS
from musterbook.sources.dialects import Dialect
from musterbook.sources.layouts import LAYOUTS
from musterbook.streaming import attendance, intake, ledger
from musterbook.streaming.runner import read_stream

Arguments = argparse.Namespace

EXPORTS = {
    "csv": exports.export_csv,
    "workbooks": exports.export_workbooks,
    "office-workbooks": exports.export_for_offices,
    "local-workbooks": exports.export_consolidated,
}

# Maps each streaming job to its start function and streaming inputs.
STREAMS = {
    "candidates": (attendance.start_candidate_feed, ["attendance"]),
    "totals": (attendance.start_region_totals, ["attendance"]),
    "alerts": (attendance.start_alerts, ["attendance"]),
    "live-audit": (ledger.start_live_audit, ["attendance", "ledger", "leaves"]),
    "overdue": (ledger.start_overdue_watch, ["attendance", "ledger"]),
    "intake": (intake.start_workbook_intake, ["attendance_books"]),
}


def _parse_period(arguments: Arguments) -> Period:
    if not (arguments.start and arguments.end):
        raise InputError(
            "this job needs a period: give --start and --end as dd/MM/yyyy"
        )
    return Period.parse(arguments.start, arguments.end)


def _dialects(arguments: Arguments) -> dict[str, Dialect]:
    dialects = {}
    for name, separator, encoding, line_mode in getattr(arguments, "dialect", []):
        if line_mode not in ("single-line", "multi-line"):
            raise InputError(f"records are single-line or multi-line, not {line_mode}")
        separator = DELIMITERS.get(separator, separator)
        dialects[name] = Dialect(separator, encoding.upper(), line_mode == "multi-line")
    return dialects


def _audit(inputs: Inputs, arguments: Arguments) -> None:
    """Find unposted absences, flag those covered by leave and write the report."""
    audit.run_audit(inputs, _parse_period(arguments), arguments.output)
    _export(inputs, arguments)


def _audit_files(inputs: Inputs, arguments: Arguments) -> None:
    """Run the audit on delivered files, quarantining invalid ones."""
    ingest.run_file_audit(inputs, _parse_period(arguments), arguments.output)
    _export(inputs, arguments)


def _audit_store(inputs: Inputs, arguments: Arguments) -> None:
    """Run the audit on the typed attendance store, reading only the period's month partitions."""
    typed_store.run_store_audit(
        inputs, arguments.store, _parse_period(arguments), arguments.output
    )
    _export(inputs, arguments)


def _reconcile(inputs: Inputs, arguments: Arguments) -> None:
    """Write the report without leave annotations."""
    audit.run_reconcile(inputs, _parse_period(arguments), arguments.output)


def _annotate(inputs: Inputs, arguments: Arguments) -> None:
    """Annotate a stored report with leave types."""
    audit.run_annotate(inputs, arguments.output)


def _refresh(inputs: Inputs, arguments: Arguments) -> None:
    """Update a stored report with late-arriving leave records and append to the change log."""
    changes = incremental.refresh_annotations(inputs.leaves, arguments.output)
    GrowingTable(inputs.spark, f"{arguments.output}/leave_changes").append(changes)


def _export(inputs: Inputs, arguments: Arguments) -> None:
    """Export a stored report as CSV or workbooks."""
    for export in map(EXPORTS.get, arguments.export):
        options = (
            [arguments.workbook_findings]
            if export is exports.export_consolidated
            else []
        )
        export(
            audit.open_report(inputs.spark, arguments.output).read(),
            arguments.output,
            *options,
        )


def _draft_postings(inputs: Inputs, arguments: Arguments) -> None:
    """Draft ledger entries for unposted absences, holding back those that need manual review."""
    drafts.run_drafts(inputs, _parse_period(arguments), arguments.output)


def _rejects(inputs: Inputs, arguments: Arguments) -> None:
    """Quarantine rows whose date or workplace cannot be resolved."""
    audit.run_rejects(inputs, _parse_period(arguments), arguments.output)


def _requests(inputs: Inputs, arguments: Arguments) -> None:
    """Run the audit for each pending period request."""
    requests.run_requests(inputs, arguments.output)


def _review(inputs: Inputs, arguments: Arguments) -> None:
    """Add leave types to the regional offices' manually maintained workbooks and export them."""
    review.write_workbooks(
        review.run_review(inputs, arguments.output), arguments.output
    )


def _check(inputs: Inputs, arguments: Arguments) -> None:
    """Report corrupt, incomplete or duplicate files delivered for one input."""
    table = Table(inputs.spark, f"{arguments.output}/{arguments.name}/checks")
    table.replace(ingest.check_files(inputs, arguments.name))
    table.read().groupBy("status").count().show()


def _ingest(inputs: Inputs, arguments: Arguments) -> None:
    """Ingest the files delivered for one input into a table."""
    ingest.ingest(inputs, arguments.name, arguments.output)


def _store_attendance(inputs: Inputs, arguments: Arguments) -> None:
    """Write typed, deduplicated attendance, partitioned by month."""
    typed_store.store_attendance(inputs.attendance, arguments.output)


def _merge_delivery(inputs: Inputs, arguments: Arguments) -> None:
    """Merge one named ledger delivery into the stored posted absences."""
    incremental.merge_delivery(inputs.table("ledger"), arguments.name, arguments.output)


def _update_cases(inputs: Inputs, arguments: Arguments) -> None:
    """Update the stored case list with one named audit run."""
    tables = inputs.load("attendance", "postings")
    incremental.update_cases(
        *tables, _parse_period(arguments), arguments.name, arguments.output
    )


def _stream(inputs: Inputs, arguments: Arguments) -> None:
    """Run or resume a streaming job."""
    start, input_names = STREAMS[arguments.name]
    parameters = inspect.signature(start).parameters
    options = {
        name: getattr(inputs, name)
        for name in ("placement", "rules")
        if name in parameters
    }
    if "period" in parameters:
        options["period"] = _parse_period(arguments)
    streams = (read_stream(inputs, name) for name in input_names)
    start(
        *streams, output=arguments.output, every=arguments.every, **options
    ).awaitTermination()


def _query(inputs: Inputs, arguments: Arguments) -> None:
    """Run a named query on a directory of tables, and write the result or show its first rows."""
    query = named_queries()[arguments.name]
    options = {}
    if arguments.start or arguments.end:
        if "period" not in inspect.signature(query).parameters:
            raise InputError(f"{arguments.name} takes no period")
        options["period"] = _parse_period(arguments)
    result = query(inputs.spark, arguments.data, **options)
    if arguments.output:
        Table(inputs.spark, f"{arguments.output}/{arguments.name}").replace(result)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def add_job(job: Callable, period: bool = False) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, start=None, end=None)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--data", required=job is _query, help="folder of <input>.parquet"
        )
        command.add_argument(
            "--output", required=job is not _query, help="folder for the results"
        )
        if period:
            command.add_argument(
                "--start", help="first day of the period, as dd/MM/yyyy"
            )
            command.add_argument("--end", help="last day of the period, as dd/MM/yyyy")
        if job in (_audit, _audit_files, _audit_store, _export):
            command.add_argument(
                "--workbook-findings",
                type=int,
                default=MAX_SHEET_ROWS,
                help="findings after which the consolidated workbook is continued in another",
            )
        if job is not _query:
            input_group = command.add_argument_group("inputs that do not lie in --data")
            for source in (*LAYOUTS, *FILE_INPUTS):
                input_group.add_argument(
                    f"--{source.replace('_', '-')}", nargs="+", metavar="PATH"
                )
            input_group.add_argument(
                "--dialect",
                nargs=4,
                action="append",
                default=[],
                metavar=("INPUT", "SEPARATOR", "ENCODING", "RECORDS"),
                help="how an input's CSV files are written, as: ledger semicolon UTF-8 single-line",
            )
        return command

    for job in (_audit, _audit_files, _audit_store):
        command = add_job(job, period=True)
        command.add_argument("--export", nargs="+", choices=EXPORTS, default=[])
        if job is _audit_store:
            command.add_argument(
                "--store", required=True, help="the --output of store-attendance"
            )
    for job in (_reconcile, _draft_postings, _rejects):
        add_job(job, period=True)
    for job in (_annotate, _refresh, _requests, _review, _store_attendance):
        add_job(job)
    add_job(_export).add_argument("export", nargs="+", choices=EXPORTS)
    for job in (_check, _ingest):
        add_job(job).add_argument("name", choices=ingest.READERS)
    add_job(_merge_delivery).add_argument(
        "name", help="a name that only this delivery has"
    )
    add_job(_update_cases, period=True).add_argument(
        "name", help="a name that only this run has"
    )
    stream = add_job(_stream, period=True)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="poll at this interval instead of stopping when caught up"
    )
    add_job(_query, period=True).add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on invalid input or a write conflict."""
    arguments = build_parser().parse_args(argv)
    if arguments.job is None:
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    input_paths = {
        name: getattr(arguments, name, None) for name in (*LAYOUTS, *FILE_INPUTS)
    }
    try:
        if arguments.start or arguments.end:
            # Fail fast on an invalid period, before requesting cluster resources.
            _parse_period(arguments)
        sources = {name: paths for name, paths in input_paths.items() if paths}
        dialects = _dialects(arguments)
        spark = build_session(arguments.master)
        arguments.job(Inputs(spark, arguments.data, dialects, **sources), arguments)
    except (InputError, ConcurrentWriteError) as error:
        print(f"musterbook: {error}", file=sys.stderr)
        return 1
    return 0
