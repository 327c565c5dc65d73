"""Command-line interface. Every path option can also be set with an environment variable."""

import argparse
import datetime
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundflow import plans, publishing
from fundflow.book import FundBook
from fundflow.operators.timeseries import Fill
from fundflow.publishing import Arrangement
from fundflow.quality.gates import PUBLISHED, require_sheets
from fundflow.schemas import INPUT_SCHEMAS
from fundflow.separate_runs import publish_each_workbook
from fundflow.session import build_session
from fundflow.sources.outputs import WRITERS, Outputs
from fundflow.sources.tables import TableFolder, read_and_validate_table
from fundflow.sources.workbook_folder import WorkbookFolder
from fundflow.sources.workbooks import Layout, rejected_parts
from fundflow.streaming.feeds import WATCHED_TABLES, Inbox

log = logging.getLogger("fundflow")

_QUARANTINED_INPUT_TABLE = "quarantined_input_rows"
_POLL_INTERVAL_SECONDS = 60

# Parsers for job option types whose constructor cannot parse the string value correctly.
_OPTION_PARSERS = {
    bool: {"true": True, "false": False}.__getitem__,
    datetime.date: datetime.date.fromisoformat,
    Sequence[datetime.date]: lambda text: list(
        map(datetime.date.fromisoformat, text.split(","))
    ),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``fundflow.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.ispkg:
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module_info.name and not name.startswith("_"):
                    jobs[name] = job
    return jobs


def _add_path_option(
    parser: argparse.ArgumentParser, name: str, default: str | None, help_text: str
) -> None:
    env_var = f"FUNDFLOW_{name.upper()}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=os.environ.get(env_var) or default,
        metavar="PATH",
        help=f"{help_text} (or set {env_var}; now %(default)s)",
    )


def _add_common_options(
    parser: argparse.ArgumentParser, default_input: str, input_help: str
) -> None:
    _add_path_option(parser, "input", default_input, input_help)
    _add_path_option(
        parser,
        "output_dir",
        "outputs",
        "folder for all tables without a path of their own",
    )
    parser.add_argument(
        "--format", choices=WRITERS, default="parquet", help="format of the tables"
    )


def _add_publishing_options(parser: argparse.ArgumentParser) -> None:
    for table in publishing.PUBLISHED_TABLES:
        _add_path_option(
            parser, f"{table}_output", None, f"folder that the {table} table replaces"
        )
    parser.add_argument(
        "--fill",
        choices=[fill.value for fill in Fill],
        default=Fill.NEXT.value,
        help="the observation that a gap in prices or ratios takes",
    )
    parser.add_argument(
        "--keep-zeros",
        action="store_true",
        help="take a reported 0 as an exit, not as missing",
    )
    parser.add_argument(
        "--rows",
        choices=[arrangement.value for arrangement in Arrangement],
        default=Arrangement.SORTED.value,
        help="whether the tables are sorted, which costs a shuffle each, and also numbered",
    )
    parser.add_argument(
        "--fail-on",
        action="append",
        default=[],
        metavar="REASON",
        help="fail before writing if any row is rejected for this reason, such as unknown_ticker",
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _add_workbook_options(parser: argparse.ArgumentParser) -> None:
    _add_path_option(
        parser, "splits", None, "the register of share splits, as Parquet or CSV"
    )
    _add_key_value_option(
        parser, "--alias", "USUAL=ACTUAL", "another name for a sheet or a header"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundflow", description="Fund holdings analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    rebuild = commands.add_parser(
        "rebuild", help="build the four core tables from workbooks"
    )
    _add_common_options(rebuild, "workbooks", "an .xlsx file or a folder of them")
    _add_workbook_options(rebuild)
    _add_publishing_options(rebuild)
    rebuild.set_defaults(command=_rebuild)

    rebuild_each = commands.add_parser(
        "rebuild-each", help="build them from each workbook by itself"
    )
    _add_path_option(
        rebuild_each, "input", "workbooks", "an .xlsx file or a folder of them"
    )
    _add_path_option(
        rebuild_each,
        "output_dir",
        "outputs/by_workbook",
        "folder for the tables of all workbooks",
    )
    _add_workbook_options(rebuild_each)
    rebuild_each.add_argument(
        "--extra-columns",
        action="store_true",
        help="keep further columns of prices and fees",
    )
    rebuild_each.set_defaults(command=_rebuild_each)

    publish = commands.add_parser(
        "publish", help="build the four core tables from raw tables"
    )
    _add_common_options(publish, "tables", "the folder of raw tables")
    _add_publishing_options(publish)
    publish.set_defaults(command=_publish)

    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument(
        "job", choices=find_jobs(), metavar="job", help="a name from `fundflow jobs`"
    )
    _add_common_options(run, "tables", "the folder of raw tables")
    _add_key_value_option(
        run, "--set", "OPTION=VALUE", "an option of the job, such as as_of=2025-03-31"
    )
    run.set_defaults(command=_run)

    watch = commands.add_parser(
        "watch", help="keep a table current from files that arrive"
    )
    watch.add_argument("table", choices=WATCHED_TABLES)
    _add_path_option(
        watch,
        "inbox",
        "inbox",
        "the folder with report_cells/, nav_quotes/ and workbooks/",
    )
    _add_path_option(
        watch, "input", "tables", "the folder with the products and splits"
    )
    _add_path_option(
        watch, "state_dir", "state", "folder for the stored tables and checkpoints"
    )
    watch.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    watch.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "5 minutes"'
    )
    watch.set_defaults(command=_watch)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _get_published_outputs(spark: SparkSession, options: argparse.Namespace) -> Outputs:
    paths = {
        table: getattr(options, f"{table}_output")
        for table in publishing.PUBLISHED_TABLES
    }
    return Outputs(spark, options.output_dir, paths, options.format)


def _publish_raw_tables(
    raw: Mapping[str, DataFrame],
    input_quarantines: Mapping[str, DataFrame],
    options: argparse.Namespace,
) -> None:
    """Publish from raw tables. ``input_quarantines`` holds the records rejected at ingestion."""
    outputs = _get_published_outputs(build_session(), options)
    book = publishing.staged(FundBook(raw, Fill(options.fill), not options.keep_zeros))
    if options.fail_on:
        rejected = [
            publishing.rejected_rows(book, name) for name in publishing.QUARANTINES
        ]
        reason_counts = publishing.count_reasons(
            [*input_quarantines.values(), *rejected]
        )
        if fatal_reasons := sorted(reason_counts.keys() & options.fail_on):
            raise ValueError(
                f"Nothing was written: rows would be quarantined as {fatal_reasons}"
            )

    published = publishing.publish_book(book, outputs, Arrangement(options.rows))
    for table, df in input_quarantines.items():
        outputs.write(table, df)
    outputs.write("control_totals", publishing.control_totals(published)).show(
        truncate=False
    )
    if n_incomplete := outputs.written["missing_months"].count():
        log.warning(
            "%d reports lack months; see %s",
            n_incomplete,
            outputs.path("missing_months"),
        )
    quarantines = (
        outputs.written[table]
        for table in (*input_quarantines, *publishing.QUARANTINES.values())
    )
    for reason, n_rows in sorted(publishing.count_reasons(quarantines).items()):
        log.warning("%d rows are quarantined as %s", n_rows, reason)


def _read_splits(
    spark: SparkSession, path: str | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the share splits and their invalid rows, keyed by quarantine table name."""
    if not path:
        log.warning(
            "No register of splits was given, so holdings stay in the units reported"
        )
        return spark.createDataFrame([], INPUT_SCHEMAS["share_splits"]), {}
    splits, invalid_rows = read_and_validate_table(
        spark, path, INPUT_SCHEMAS["share_splits"]
    )
    return splits, {_QUARANTINED_INPUT_TABLE: invalid_rows}


def _rebuild(options: argparse.Namespace) -> None:
    spark = build_session()
    layout = Layout(dict(options.alias))
    splits, input_quarantines = _read_splits(spark, options.splits)
    sheets = publishing.open_workbooks(
        WorkbookFolder(spark, options.input).read(), layout
    )
    require_sheets(sheets, layout)
    input_quarantines["quarantined_workbook_parts"] = rejected_parts(sheets, layout)
    raw = publishing.extract_tables(sheets, layout)
    _publish_raw_tables({**raw, "share_splits": splits}, input_quarantines, options)


def _rebuild_each(options: argparse.Namespace) -> None:
    spark = build_session()
    layout = Layout(dict(options.alias))
    splits, input_quarantines = _read_splits(spark, options.splits)
    folder = WorkbookFolder(spark, options.input)
    outputs = Outputs(spark, options.output_dir)
    runs = publish_each_workbook(folder, splits, outputs, layout, options.extra_columns)
    for table, df in input_quarantines.items():
        outputs.write(table, df)
    failed_runs = runs.filter(runs["status"] != PUBLISHED).select(
        "path", "status", "detail"
    )
    for failure in failed_runs.toLocalIterator():
        log.error("%s was not published: %s %s", *failure)
    if n_failed := failed_runs.count():
        raise ValueError(
            f"{n_failed} workbooks failed; see {outputs.path('runs')} and --alias"
        )


def _publish(options: argparse.Namespace) -> None:
    folder = TableFolder(build_session(), options.input)
    raw = {name: folder[name] for name in publishing.INPUTS}
    invalid_rows = reduce(DataFrame.union, folder.unusable.values())
    _publish_raw_tables(raw, {_QUARANTINED_INPUT_TABLE: invalid_rows}, options)


def _parse_job_arguments(
    job: Callable, raw_options: dict[str, str], output_dir: str
) -> dict[str, object]:
    _, _, *parameters = inspect.signature(job).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in parameters}
    arguments = {"output_dir": output_dir} if types.pop("output_dir", None) else {}
    for name, text in raw_options.items():
        if name not in types:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has {sorted(types)}"
            )
        arguments[name] = _OPTION_PARSERS.get(types[name], types[name])(text)
    return arguments


def _run(options: argparse.Namespace) -> None:
    spark = build_session()
    job = find_jobs()[options.job]
    outputs = Outputs(
        spark, f"{options.output_dir}/{options.job}", file_format=options.format
    )
    result = job(
        spark,
        options.input,
        **_parse_job_arguments(job, dict(options.set), outputs.folder),
    )
    outputs.write("result", result).show()
    log.info("The result is in %s", outputs.path("result"))


def _watch(options: argparse.Namespace) -> None:
    spark = build_session()
    inbox = Inbox(spark, options.inbox, options.files_per_batch)
    book = FundBook.read(spark, options.input)
    job, stream = inbox.connect(
        options.table, f"{options.state_dir}/{options.table}", book
    )
    query = job.start(stream, options.every)
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        job.sweep()
    job.result().show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if it fully succeeded."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except Exception:
        log.exception(
            "The run failed; do not rely on its output until it has been run again"
        )
        return 1
    return 0
