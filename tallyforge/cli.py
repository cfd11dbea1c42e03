"""The command line: one subcommand for each job that runs from files to a stored result.

Inputs are Parquet unless stated. `out` is a folder that must not hold the result yet. Findings
such as refused files are kept in full beside it, in `<out>-reports`.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyforge.catalog import get_named_queries
from tallyforge.operators import combinatorics
from tallyforge.operators.forest.fitting import TRAINING_ROWS
from tallyforge.operators.forest.rule import Forest
from tallyforge.operators.load_shifting import SHIFTABLE_LOAD
from tallyforge.plans.comments import opinions
from tallyforge.plans.integers import loading
from tallyforge.plans.lists.expansion import filter_expandable_lists
from tallyforge.plans.load.schedules import compare_first_period
from tallyforge.plans.motion.activity import (
    WINDOW,
    assess_on_exports,
    label_windows,
    save_nodes,
    unlabelled_windows,
)
from tallyforge.plans.motion.gait import build_gait_report
from tallyforge.plans.motion.samples import parse_exported_samples, ingest_exports
from tallyforge.plans.readings.models import evaluate_forest
from tallyforge.plans.tables.loading import load_any_csv
from tallyforge.reporting import LOG, REPORT_DIR_CONF_KEY
from tallyforge.session import build_session, configured
from tallyforge.sources import integer_csv, synthetic
from tallyforge.sources.accel_csv import read_quoted_recordings, read_recording_lines
from tallyforge.sources.comment_pages import read_page_files
from tallyforge.sources.csv_files import read_csv
from tallyforge.sources.lookup_table import LookupTable
from tallyforge.streaming import jobs
from tallyforge.streaming.gait import GaitMetrics
from tallyforge.streaming.live_steps import LiveStepAlerts
from tallyforge.streaming.sentiment import VideoSentiment
from tallyforge.workspace import write_table

MIB = 2**20
ANNOTATION_SCHEMA = "interval_id bigint, recording_id string, start_s double, end_s double, activity string"
STREAM_JOBS = {
    "csv-load": jobs.CsvLoad,
    "daily-consumption": jobs.DailyConsumption,
    "load-schedules": jobs.LoadSchedules,
    "video-sentiment": VideoSentiment,
    "second-stats": jobs.SecondStats,
    "gait-metrics": GaitMetrics,
    "step-alerts": LiveStepAlerts,
}


def expand(spark: SparkSession, args: Namespace) -> None:
    """List the sequences, permutations or multisets of every item list."""
    lists = spark.read.parquet(args.lists)
    if args.kind == "multisets":
        rows = combinatorics.explode_multisets(lists, "elements", args.size)
    else:
        explode = getattr(combinatorics, f"explode_{args.kind}")
        rows = explode(
            filter_expandable_lists(lists, f"{args.out}/refused"), "elements"
        )
    _write_and_show(rows, f"{args.out}/{args.kind}")


def generate_csv(spark: SparkSession, args: Namespace) -> None:
    """Write CSV files of random integers until they reach a size."""
    target = int(args.size_mib * MIB)
    chunk = int(args.chunk_mib * MIB)
    size = integer_csv.write_csv_to_size(
        spark, args.out, target, args.columns, chunk, args.seed
    )
    LOG.info("Wrote %d bytes to %s", size, args.out)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of integer CSV files to a table and prepare it for lookups."""
    table = loading.load_csv_to_table(
        spark,
        args.source,
        args.table,
        args.lookups,
        args.columns,
        args.batch,
        args.bloom,
    )
    LOG.info("%s now has %d rows", args.table, table.read().count())


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files with any columns to a table, taking names and types from the files."""
    table = load_any_csv(
        spark, args.source, args.table, args.lookups, args.separator, args.batch
    )
    LOG.info(
        "%s now has %d rows of %s",
        args.table,
        table.read().count(),
        table.read().dtypes,
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Index columns of a loaded table without copying it. Later loads keep the indexes current."""
    table = LookupTable(spark, args.table)
    table.index(args.columns)
    LOG.info("%s takes %s", args.table, table.stored_bytes())


def lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch the rows of a loaded table in which a column has a value."""
    table = LookupTable(spark, args.table)
    parse = {"bigint": int, "double": float}.get(
        dict(table.read().dtypes).get(args.column), str
    )
    _write_and_show(table.lookup(args.column, parse(args.value)), args.out)


def generate_readings(spark: SparkSession, args: Namespace) -> None:
    """Write a table of generated meter readings."""
    sizes = args.customers, args.readings, args.products
    _write_and_show(synthetic.gen_meter_readings(spark, *sizes, args.seed), args.out)


def consumption(spark: SparkSession, args: Namespace) -> None:
    """Train a random forest on meter readings and report its error on held-out ones."""
    _write_and_show(
        evaluate_forest(spark.read.parquet(args.readings), forest=_build_forest(args)),
        args.out,
    )


def generate_load(spark: SparkSession, args: Namespace) -> None:
    """Write a table of generated hourly load forecasts."""
    _write_and_show(
        synthetic.gen_hourly_load(spark, args.sites, args.days, seed=args.seed),
        args.out,
    )


def schedule(spark: SparkSession, args: Namespace) -> None:
    """Schedule each site's first hours optimally and by the heuristic, and compare the costs."""
    forecasts = spark.read.parquet(args.forecasts)
    path = f"{args.out}/schedules"
    comparison = compare_first_period(
        forecasts, path, args.period_hours, args.shiftable
    )
    _write_and_show(comparison, f"{args.out}/comparison")


def sentiment(spark: SparkSession, args: Namespace) -> None:
    """Score the comments in fetched pages, export them as CSV and summarise each video."""
    pages = (
        read_page_files(spark, args.pages)
        if args.json
        else spark.read.parquet(args.pages)
    )
    scored = opinions.export_sentiment(
        pages, _lexicon(spark, args), f"{args.out}/csv", args.limit
    )
    _write_and_show(opinions.summarize_by_video(pages, scored), f"{args.out}/summary")


def gait(spark: SparkSession, args: Namespace) -> None:
    """Count steps and estimate cadence and step length for a folder of accelerometer CSV files."""
    _write_and_show(build_gait_report(_read_recordings(spark, args)), args.out)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of accelerometer CSV files into one table of typed samples."""
    ingest_exports(_read_recordings(spark, args), args.out, with_extras=True).show()


def activity(spark: SparkSession, args: Namespace) -> None:
    """Train and assess a classifier from accelerometer CSV files and a CSV file of annotations."""
    annotations = read_csv(spark, args.annotations, ANNOTATION_SCHEMA)
    lines = _read_recordings(spark, args)
    found = assess_on_exports(
        lines, annotations, _build_forest(args), args.training_rows
    )
    found.answers.write.parquet(f"{args.out}/windows")
    save_nodes(found.model, f"{args.out}/model")
    _write_and_show(found.report, f"{args.out}/report")


def label(spark: SparkSession, args: Namespace) -> None:
    """Label the windows of accelerometer CSV files from a forest's stored table of nodes."""
    windows = unlabelled_windows(parse_exported_samples(_read_recordings(spark, args)))
    labelled = label_windows(windows, spark.read.parquet(args.model))
    _write_and_show(labelled.select(*WINDOW, "start_s", "predicted"), args.out)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the tables in a state folder current as Parquet files arrive in an inbox."""
    extra = [_lexicon(spark, args)] if args.job == "video-sentiment" else []
    job = STREAM_JOBS[args.job](spark, args.state, *extra)
    if not args.once:
        job.start(
            args.inbox, processingTime=args.every or job.interval
        ).awaitTermination()
        return
    job.drain(args.inbox)
    try:
        _write_and_show(job.result(), args.out)
    except FileNotFoundError:
        LOG.info("Nothing has arrived in %s yet.", args.inbox)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_and_show(get_named_queries()[args.name](spark, args.data_dir), args.out)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. It leaves the chosen one's function in `run`."""
    parser = argparse.ArgumentParser(prog="tallyforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *paths: str, **options: float | str
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path)
        for option, default in options.items():
            flag = f"--{option.replace('_', '-')}"
            hint = f"default: {default}"
            command.add_argument(flag, type=type(default), default=default, help=hint)
        return command

    columns = integer_csv.DEFAULT_COLUMNS
    forest = Forest()._asdict()
    batch_help = "a name for this load, so that a retry adds no rows twice"
    lexicon_help = "a lexicon table; by default the built-in English one"

    command = add(expand, "lists", "out", size=3)
    kinds = ["sequences", "permutations", "multisets"]
    command.add_argument("--kind", choices=kinds, default=kinds[0])

    size = integer_csv.DEFAULT_TARGET_BYTES / MIB
    chunk = integer_csv.DEFAULT_CHUNK_BYTES / MIB
    add(generate_csv, "out", size_mib=size, columns=columns, chunk_mib=chunk, seed=42)
    command = add(load_csv, "source", "table", columns=columns)
    command.add_argument(
        "--lookups", nargs="*", default=loading.LOOKUP_COLUMNS, metavar="COLUMN"
    )
    command.add_argument("--bloom", nargs="*", default=(), metavar="COLUMN")
    command.add_argument("--batch", help=batch_help)
    command = add(load_table, "source", "table", separator=",")
    command.add_argument("--lookups", nargs="*", default=(), metavar="COLUMN")
    command.add_argument("--batch", help=batch_help)
    add(index, "table").add_argument("columns", nargs="+")
    add(lookup, "table", "column", "value").add_argument("--out")

    add(generate_readings, "out", customers=100, readings=1000, products=5, seed=42)
    add(consumption, "readings", "out", **forest)
    add(generate_load, "out", sites=1, days=30, seed=42)
    add(schedule, "forecasts", "out", period_hours=24, shiftable=SHIFTABLE_LOAD)

    command = add(sentiment, "pages", "out", limit=opinions.ANALYSIS_LIMIT)
    command.add_argument(
        "--json", action="store_true", help="read <video>/<number>.json files"
    )
    command.add_argument("--lexicon", help=lexicon_help)

    for command in (
        add(ingest, "recordings", "out"),
        add(gait, "recordings", "out"),
        add(
            activity,
            "recordings",
            "annotations",
            "out",
            training_rows=TRAINING_ROWS,
            **forest,
        ),
        add(label, "recordings", "model", "out"),
    ):
        command.add_argument(
            "--quoted", action="store_true", help="fields may be in double quotes"
        )

    command = add(stream)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inbox")
    command.add_argument("state")
    command.add_argument(
        "--every", help="time between batches; by default the job's own"
    )
    command.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    command.add_argument(
        "--out", help="with --once, where to store a copy of the current result"
    )
    command.add_argument("--lexicon", help=lexicon_help)

    command = add(query)
    command.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument("--out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    spark, reports = build_session(), {}
    if getattr(args, "out", None) and not spark.conf.get(REPORT_DIR_CONF_KEY, None):
        reports[REPORT_DIR_CONF_KEY] = f"{args.out.rstrip('/')}-reports"
    try:
        with configured(spark, reports):
            args.run(spark, args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        # Spark follows its own messages with a semicolon and the whole query plan.
        raise SystemExit("ERROR " + str(error).partition(";\n")[0]) from error


def _write_and_show(result: DataFrame, path: str | None) -> None:
    """Store the result if there is a place for it, and print its first rows."""
    (write_table(result, path) if path else result).show()


def _read_recordings(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_quoted_recordings if args.quoted else read_recording_lines)(
        spark, args.recordings
    )


def _build_forest(args: Namespace) -> Forest:
    return Forest(args.trees, args.seed)


def _lexicon(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.lexicon) if args.lexicon else None
