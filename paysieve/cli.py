"""Command-line interface. See `python -m paysieve --help`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve import queries
from paysieve.operators.classes import OVERSAMPLE, STRATEGIES
from paysieve.plans.prepare import SOURCE_FORMATS, prepare
from paysieve.roles import SEED, TEST_SIZE
from paysieve.session import session_builder
from paysieve.sources.dialect import EXPORTED, DEFAULT_DIALECT
from paysieve.sources.folders import Folder, Versions
from paysieve.streaming.ingest import CsvIngest


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    options.command(options)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `paysieve.queries` that take `(spark, data_dir)`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries_by_name[name] = function
    return queries_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paysieve", description="Training data and fraud signals from payment tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    prepare_parser = subparsers.add_parser(
        "prepare", help="turn raw payments into balanced train and test sets"
    )
    prepare_parser.add_argument(
        "source", help="a CSV file, a folder of them, or a Parquet table"
    )
    prepare_parser.add_argument("output", help="the folder to publish in")
    prepare_parser.add_argument(
        "--format", choices=SOURCE_FORMATS, default=SOURCE_FORMATS[0]
    )
    prepare_parser.add_argument("--balance", choices=STRATEGIES, default=OVERSAMPLE)
    prepare_parser.add_argument(
        "--split-first",
        action="store_true",
        help="keep the test set out of fitting and balancing",
    )
    prepare_parser.add_argument(
        "--test-size",
        type=_fraction_or_count,
        default=TEST_SIZE,
        help="a fraction or a number of rows",
    )
    prepare_parser.add_argument("--seed", type=int, default=SEED)
    prepare_parser.set_defaults(command=_prepare)

    ingest_parser = subparsers.add_parser(
        "ingest", help="stage the CSV files that are new in a folder"
    )
    ingest_parser.add_argument("source", help="the folder in which files arrive")
    ingest_parser.add_argument(
        "output", help="the folder to publish in; the job resumes from there"
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching, for example every '5 minutes'",
    )
    ingest_parser.add_argument(
        "--exported",
        action="store_true",
        help="allow compression, byte-order marks and line breaks",
    )
    ingest_parser.set_defaults(command=_ingest)

    run_parser = subparsers.add_parser(
        "run", help="run one query over a folder of the standard tables"
    )
    run_parser.add_argument(
        "query", choices=sorted(available_queries()), metavar="query"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="the folder to publish in")
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _fraction_or_count(text: str) -> float | int:
    return int(text) if text.isdigit() else float(text)


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _prepare(options: argparse.Namespace) -> None:
    prepared = prepare(
        _get_spark_session(),
        options.source,
        options.output,
        options.balance,
        source_format=options.format,
        split_first=options.split_first,
        test_size=options.test_size,
        seed=options.seed,
    )
    for name, report in prepared.reports.items():
        print(name)
        report.show(100, truncate=False)
    print("features:", ", ".join(prepared.fitted.feature_names))


def _ingest(options: argparse.Namespace) -> None:
    job = CsvIngest(
        options.source,
        Folder(_get_spark_session(), options.output),
        EXPORTED if options.exported else DEFAULT_DIALECT,
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up().show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    query = available_queries()[options.query]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, options.data_dir, output=options.output)
    else:
        result = query(spark, options.data_dir)
        if options.output:
            with Versions.at(spark, options.output).publish() as version:
                result = version.write(options.query, result)
    result.show()


def _list(options: argparse.Namespace) -> None:
    for name, query in available_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
