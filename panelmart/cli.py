"""The command line: `python -m panelmart <command>`, or `spark-submit panelmart/__main__.py <command>`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmart.errors import PanelmartError
from panelmart.jobs import refresh as refreshing
from panelmart.jobs.cleaning import Selection, clean_raw_zone, clean_release
from panelmart.jobs.conforming import conform_panel
from panelmart.jobs.landing import land as land_downloads
from panelmart.jobs.landing import open_ledger
from panelmart.jobs.profiling import profile_zone
from panelmart.jobs.quarantine import quarantine_records
from panelmart.jobs.refining import refine_trusted_zone
from panelmart.jobs.revising import RevisedPanel
from panelmart.operators import measures
from panelmart.operators.charts import chart_series
from panelmart.operators.deliveries import current_panel_files
from panelmart.operators.profiling import column_info
from panelmart.operators.published_history import published_history
from panelmart.plans.registry import QUERIES
from panelmart.session import get_session
from panelmart.sources.catalog import countries_below, publish_refined
from panelmart.sources.exports import read_wide_csv, write_csv, write_json_records
from panelmart.sources.storage import validate_overwrite_target
from panelmart.sources.tables import read_with_table_schema, read_table
from panelmart.sources.zones import read_refined, read_zone, write_zone
from panelmart.streaming.registry import STREAMS
from panelmart.study import (
    LIFE_TOTAL,
    LOW_LIFE_EXPECTANCY,
    PANEL_SUFFIX,
    STUDY_INDICATORS,
    TRUSTED_YEARS,
    measure_name,
)

# Exit codes besides 0: the command could not do its work; it did, but some files could not be landed;
# or cleaning accepted no file, so that the zones after it are empty.
EXIT_FAILURE = 1
EXIT_FILES_FAILED = 3
EXIT_NO_FILES_ACCEPTED = 4

Arguments = argparse.Namespace


def land(spark: SparkSession, args: Arguments) -> int:
    """Put downloaded files into the raw zone."""
    landing = land_downloads(spark, _resolve_source(spark, args), args.raw, args.ledger)
    print(landing)
    return 0 if landing.succeeded else EXIT_FILES_FAILED


def clean(spark: SparkSession, args: Arguments) -> int:
    """Replace the trusted zone from the panel files of the raw zone, and list rejected files."""
    ledger = open_ledger(spark, args.ledger).read() if args.ledger else None
    cleaning = clean_raw_zone(
        spark, args.raw, args.trusted, _build_selection(args), ledger=ledger
    )
    print(cleaning)
    _write_or_show(cleaning.rejected, args)
    return EXIT_NO_FILES_ACCEPTED if cleaning.n_rejected == cleaning.n_files else 0


def inspect_release(spark: SparkSession, args: Arguments) -> None:
    """Give the inferred type and the number of values of each column of one CSV release."""
    _write_or_show(column_info(read_wide_csv(spark, args.csv)), args)


def slice_release(spark: SparkSession, args: Arguments) -> None:
    """Replace the trusted zone from one CSV release, whichever years it ends with."""
    print(
        f"{clean_release(spark, args.csv, args.trusted, args.indicators, args.infer_types)} records"
    )


def refine(spark: SparkSession, args: Arguments) -> None:
    """Replace the refined zone from the trusted zone."""
    options = {
        "strict": args.strict,
        "include_last_year": args.include_last_year,
        "skip_gaps": args.skip_gaps,
    }
    print(
        f"{refine_trusted_zone(spark, args.trusted, args.refined, **options)} countries"
    )


def refresh(spark: SparkSession, args: Arguments) -> int:
    """Land, clean and refine in one go. This is the command to schedule."""
    lake = refreshing.Lake(args.lake, _build_selection(args))
    return _report_outcomes(
        refreshing.refresh(
            spark, _resolve_source(spark, args), lake, args.until, args.skip_unchanged
        )
    )


def resume(spark: SparkSession, args: Arguments) -> int:
    """Finish a refresh that stopped."""
    return _report_outcomes(
        refreshing.resume(spark, refreshing.Lake(args.lake, _build_selection(args)))
    )


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Set aside the bad records of the current panel files in a table of files, and count them per file."""
    files = current_panel_files(
        read_with_table_schema(spark, args.files, "extracted_files")
    )
    _write_or_show(quarantine_records(files, args.folder).counts, args)


def conform(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with the raw panel under its listed labels, and a quarantine with the rows that fit none."""
    for target in (args.conformed, args.quarantine):
        validate_overwrite_target(spark, args.data_dir, target)
    tables = [
        read_table(spark, args.data_dir, name)
        for name in ("raw_panel", "countries", "indicators")
    ]
    print(conform_panel(*tables, args.conformed, args.quarantine))


def backfill_history(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with every figure that refreshes of a table of files published, and when it stood."""
    validate_overwrite_target(spark, args.files, args.history)
    history = published_history(
        read_with_table_schema(spark, args.files, "extracted_files"), args.minutes
    )
    print(f"{write_zone(history, args.history)} figures")


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a table of corrections into a stored panel. Neither the order of merges nor repeats matter."""
    panel = RevisedPanel(spark, args.folder)
    if args.start_from:
        panel.initialize(read_with_table_schema(spark, args.start_from, "raw_panel"))
    panel.merge(read_with_table_schema(spark, args.revisions, "cell_revisions"))
    _write_or_show(panel.read(), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on an inbox of Parquet files, from where it last stopped."""
    job = STREAMS[args.job].open(spark, args.folder, args.tables)
    job.catch_up(args.inbox, args.every, args.max_files)
    _write_or_show(job.result(), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Declare the refined zone as an external table in the session's catalog."""
    print(
        publish_refined(spark, args.refined, args.database, args.table, args.indicators)
    )


def below(spark: SparkSession, args: Arguments) -> None:
    """Publish the refined zone and report the countries whose measure is below a threshold."""
    table = publish_refined(
        spark, args.refined, args.database, args.table, args.indicators
    )
    _write_or_show(countries_below(spark, table, args.measure, args.threshold), args)


def list_measures(spark: SparkSession, args: Arguments) -> None:
    """Print the names of the refined zone's measures as JSON."""
    print(
        json.dumps(
            {
                "available_data_columns": measures.measure_names(
                    read_refined(spark, args.refined)
                )
            }
        )
    )


def measure(spark: SparkSession, args: Arguments) -> None:
    """Give one measure, named in any case, for all countries: as two columns or as JSON records."""
    answer = measures.measure_records if args.json else measures.select_measure
    _write_or_show(answer(read_refined(spark, args.refined), args.name), args)


def profile(spark: SparkSession, args: Arguments) -> None:
    """Give the shape and the descriptive statistics of any Parquet zone."""
    profiled = profile_zone(spark, args.zone)
    print(profiled)
    _write_or_show(profiled.statistics, args)


def chart(spark: SparkSession, args: Arguments) -> None:
    """Give the line and bar chart data of the refined zone."""
    _write_or_show(chart_series(read_refined(spark, args.refined)), args)


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Replace a CSV export of any Parquet zone."""
    validate_overwrite_target(spark, args.zone, args.target)
    write_csv(read_zone(spark, args.zone), args.target, args.single_file)


def export_json(spark: SparkSession, args: Arguments) -> None:
    """Replace a JSON Lines export of the refined zone, with one folder per measure."""
    validate_overwrite_target(spark, args.refined, args.target)
    write_json_records(
        measures.to_json_records(read_refined(spark, args.refined)), args.target
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def list_queries() -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:30}{inspect.getdoc(function).splitlines()[0]}"
            for name, function in QUERIES.items()
        )
    )


def _resolve_source(spark: SparkSession, args: Arguments) -> DataFrame | str:
    return (
        read_with_table_schema(spark, args.source, "extracted_files")
        if args.from_table
        else args.source
    )


def _build_selection(args: Arguments) -> Selection:
    return Selection(
        args.indicators,
        range(args.first_year, args.first_year + len(TRUSTED_YEARS)),
        args.panel_suffix,
    )


def _report_outcomes(outcomes: refreshing.Outcomes) -> int:
    """Print the outcomes of a refresh and return its exit code."""
    print(json.dumps(outcomes))
    if (
        "clean" in outcomes
        and outcomes["clean"]["n_rejected"] == outcomes["clean"]["n_files"]
    ):
        return EXIT_NO_FILES_ACCEPTED
    return (
        EXIT_FILES_FAILED
        if "land" in outcomes and not outcomes["land"]["succeeded"]
        else 0
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each public function above, named and described by it."""
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )
    output.add_argument("--show", type=int, default=20, help="rows to show")
    studied = argparse.ArgumentParser(add_help=False)
    studied.add_argument(
        "--indicators",
        nargs="+",
        default=STUDY_INDICATORS,
        help="full names; default: the study's",
    )
    layout = argparse.ArgumentParser(add_help=False, parents=[studied])
    layout.add_argument(
        "--first-year",
        type=int,
        default=TRUSTED_YEARS[0],
        help="first of the eleven years kept",
    )
    layout.add_argument(
        "--panel-suffix", default=PANEL_SUFFIX, help="how the paths of panel files end"
    )
    downloads = argparse.ArgumentParser(add_help=False)
    downloads.add_argument("source", help="the folder of an unpacked download")
    downloads.add_argument(
        "--from-table",
        action="store_true",
        help="the source is a Parquet table of files",
    )
    table = argparse.ArgumentParser(add_help=False, parents=[studied])
    table.add_argument("--database", default="panelmart")
    table.add_argument("--table", default="country_means")

    parser = argparse.ArgumentParser(
        prog="panelmart", description="Spark jobs for panels of yearly indicators."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *locations: str, parents: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=list(parents)
        )
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(location)
        return command

    add(land, "raw", "ledger", parents=[downloads])
    command = add(clean, "raw", "trusted", parents=[layout, output])
    command.add_argument(
        "--ledger", help="the landing's ledger, which spares a search for the files"
    )
    add(inspect_release, "csv", parents=[output])
    command = add(slice_release, "csv", "trusted", parents=[studied])
    command.add_argument(
        "--infer-types",
        action="store_true",
        help="store each year in the type that its cells fit",
    )
    command = add(refine, "trusted", "refined")
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on null countries, missing and repeated rows",
    )
    command.add_argument(
        "--include-last-year",
        action="store_true",
        help="average the last trusted year too",
    )
    command.add_argument(
        "--skip-gaps",
        action="store_true",
        help="average the years present instead of giving 0",
    )
    command = add(refresh, "lake", parents=[downloads, layout])
    command.add_argument(
        "--until",
        choices=refreshing.STAGES,
        default="refine",
        help="the last stage to run",
    )
    command.add_argument(
        "--skip-unchanged",
        action="store_true",
        help="keep the zones if no file has changed",
    )
    add(resume, "lake", parents=[layout])
    add(quarantine, "files", "folder", parents=[output])
    add(conform, "data_dir", "conformed", "quarantine")
    command = add(backfill_history, "files", "history")
    command.add_argument(
        "--minutes", type=int, default=20, help="the time between two refreshes"
    )
    command = add(merge, "revisions", "folder", parents=[output])
    command.add_argument(
        "--start-from",
        help="the raw panel to store first, if the folder holds none yet",
    )
    command = add(stream, parents=[output])
    command.add_argument("job", choices=STREAMS)
    command.add_argument("inbox")
    command.add_argument(
        "folder", help="where the job keeps its tables and its progress"
    )
    command.add_argument(
        "--tables",
        default=".",
        help="the folder with the catalogue and the raw panel, if needed",
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '20 minutes'"
    )
    command.add_argument("--max-files", type=int, help="the most files in one batch")
    add(publish, "refined", parents=[table])
    command = add(below, "refined", parents=[table, output])
    command.add_argument("--measure", default=measure_name(LIFE_TOTAL))
    command.add_argument("--threshold", type=float, default=LOW_LIFE_EXPECTANCY)
    add(list_measures, "refined")
    command = add(measure, "refined", "name", parents=[output])
    command.add_argument(
        "--json",
        action="store_true",
        help="give the records that the data service returns",
    )
    add(profile, "zone", parents=[output])
    add(chart, "refined", parents=[output])
    command = add(export_csv, "zone", "target")
    command.add_argument(
        "--single-file", action="store_true", help="for small zones only"
    )
    add(export_json, "refined", "target")
    command = add(query, parents=[output])
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")
    add(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(arguments)
    if args.run is list_queries:
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelmart").setLevel(logging.INFO)
    try:
        return args.run(get_session(), args) or 0
    except PanelmartError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return EXIT_FAILURE
