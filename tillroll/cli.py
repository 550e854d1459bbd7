"""Command-line interface. Run `python -m tillroll --help` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.jobs import refresh
from tillroll.queries.catalog import QUERIES
from tillroll.session import build_session
from tillroll.sources.csv_files import InputError
from tillroll.sources.folders import join_path, scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if input validation fails."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(options.local)
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except InputError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the raw records that have too many fields"""
    refresh.validate_raw_files(spark, options.raw_dir, options.out_dir).show(
        truncate=False
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """clean customers.csv and orders.csv"""
    outputs = refresh.run_cleaning(spark, options.raw_dir, options.out_dir)
    outputs["cleaning_report"].show(truncate=False)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """compute the four reports from the clean tables and products.csv"""
    outputs = refresh.run_analysis(
        spark, options.clean_dir, options.raw_dir, options.out_dir
    )
    outputs["analysis_notes"].show(truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """clean, then compute the four reports"""
    refresh.full_refresh(spark, options.raw_dir, options.out_dir).show(truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """write the stored reports as JSON Lines"""
    records_df = refresh.publish_reports(spark, options.report_dir, options.out_dir)
    records_df.groupBy("report").count().show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a ready-made query over a folder of Parquet tables and store its result"""
    query = QUERIES[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        options.data_dir,
        **({"out_dir": options.out_dir} if accepts_out_dir else {}),
    )
    path = join_path(options.out_dir, f"{options.name}_result.parquet")
    result_df.write.parquet(path, mode="overwrite")
    spark.read.parquet(path).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Clean and analyse retail orders."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=None
    )
    input_flags_by_handler = {
        _check: ["--raw-dir"],
        _clean: ["--raw-dir"],
        _analyze: ["--clean-dir", "--raw-dir"],
        _refresh: ["--raw-dir"],
        _publish: ["--report-dir"],
        _query: ["--data-dir"],
    }
    for handler, input_flags in input_flags_by_handler.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is _query:
            subparser.add_argument("name", choices=QUERIES, metavar="NAME")
        for flag in [*input_flags, "--out-dir"]:
            subparser.add_argument(flag, required=True, metavar="FOLDER")
    return parser
