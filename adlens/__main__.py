"""Load files, label reviews, and compute or query reports from the command line.

    python -m adlens load /data/warehouse --campaigns c.csv --daily-performance d.csv --reviews r.csv
    python -m adlens label /data/warehouse --endpoint http://model-host:11434 --model your-model
    python -m adlens report /data/warehouse
    python -m adlens sql /data/warehouse "SELECT channel, roas FROM report_channel_roas"

    python -m adlens channel_roas /data/warehouse
    python -m adlens monthly_trend /data/marketing --out /data/reports/monthly_trend

The first four work on a warehouse folder and can be repeated: nothing is loaded
or labelled twice. The last form prints or saves one report over a warehouse or
over a folder with <table>.parquet for each table; --list names the reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import reports, warehouse
from adlens.plans.labelling import configured_model, label_incrementally
from adlens.sources.schemas import MODEL_TABLES, SCHEMAS
from adlens.sources.store import read_stored


def available() -> list[str]:
    return sorted(
        name for name, f in inspect.getmembers(reports, inspect.isfunction)
        if f.__module__ == reports.__name__
    )


def _session(command: str, folder: str) -> SparkSession:
    """A session whose intermediate results lie in the warehouse, unless a folder for them is set."""
    spark = SparkSession.builder.appName(f"adlens-{command}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.conf.set("spark.checkpoint.dir", f"{folder.rstrip('/')}/_work")
    return spark


def load(args: argparse.Namespace) -> DataFrame:
    files = {name: path for name in MODEL_TABLES if (path := getattr(args, name))}
    return warehouse.load_files(_session("load", args.folder), args.folder, files)


def label(args: argparse.Namespace) -> DataFrame:
    spark = _session("label", args.folder)
    for setting, value in (("endpoint", args.endpoint), ("name", args.model)):
        if value:
            spark.conf.set(f"spark.adlens.model.{setting}", value)
    reviews = read_stored(spark, f"{args.folder.rstrip('/')}/reviews", SCHEMAS["reviews"])
    if reviews is None:
        raise SystemExit(f"no reviews are loaded in {args.folder}")
    run = label_incrementally(spark, reviews, warehouse.start_labels(spark, args.folder), configured_model(spark))
    counts = [(name, value) for name, value in asdict(run).items() if isinstance(value, int)]
    return spark.createDataFrame(counts, "what string, count bigint")


def report(args: argparse.Namespace) -> DataFrame:
    return warehouse.store_analyses(_session("report", args.folder), args.folder)


def sql(args: argparse.Namespace) -> DataFrame:
    spark = _session("sql", args.folder)
    warehouse.open_tables(spark, args.folder)
    return spark.sql(args.query)


def one_report(args: argparse.Namespace) -> DataFrame:
    return getattr(reports, args.command)(_session(args.command, args.folder), args.folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--list", action="store_true", help="list the reports")
    commands = parser.add_subparsers(dest="command", metavar="command")

    def command(name: str, run, about: str) -> argparse.ArgumentParser:
        own = commands.add_parser(name, help=about)
        own.add_argument("folder", help="warehouse folder")
        own.add_argument("--rows", type=int, default=50, help="rows to print")
        own.add_argument("--out", help="write the result as Parquet here instead of printing it")
        own.set_defaults(run=run)
        return own

    files = command("load", load, "load CSV files into the warehouse")
    for name in MODEL_TABLES:
        files.add_argument(f"--{name.replace('_', '-')}", dest=name, help=f"CSV file or folder of {name}")
    model = command("label", label, "label the reviews that have no label")
    model.add_argument("--endpoint", help="address of the model server")
    model.add_argument("--model", help="name of the model")
    command("report", report, "compute the analyses and store them in the warehouse")
    command("sql", sql, "query stored tables and reports by name").add_argument("query")
    for name in available():
        command(name, one_report, getattr(reports, name).__doc__ or "print this report")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(sys.argv[1:] if argv is None else argv)
    if args.list or not args.command:
        print("\n".join(available()))
        return
    result = args.run(args)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
