"""Vendor-payment risk jobs on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.operators.quality import get_valid_rows, add_quarantine_reasons
from remitwatch.plans.daily import DailyRun, read_input
from remitwatch.plans.drop_runs import run_drops
from remitwatch.plans.loading import get_drop_outcomes, publish_gated_summaries
from remitwatch.plans.training import train_on_ledger
from remitwatch.queries import (
    anomalies,
    daily,
    feed,
    flags,
    grades,
    ingestion,
    narratives,
    payables,
    quality,
    risk,
    sampling,
    streams,
    warehouse,
)
from remitwatch.session import build_session
from remitwatch.sources.csv_files import read_drop_files
from remitwatch.sources.store import TableStore

QUERY_MODULES = (
    *(
        ingestion,
        quality,
        warehouse,
        grades,
        flags,
        payables,
        feed,
        sampling,
        narratives,
    ),
    *(anomalies, risk, daily, streams),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _list(_: argparse.Namespace) -> None:
    """List the available queries with their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query, and show or save its result."""
    query = discover_queries()[options.name]
    candidate_kwargs = {"output_dir": options.output}
    if options.run_time:
        candidate_kwargs |= {
            "run_time": options.run_time,
            "as_of": options.run_time.date(),
        }
    parameters = inspect.signature(query).parameters
    source_dirs = {
        f"{name}_dir": path
        for name in ("models", "published")
        if (path := getattr(options, name))
    }
    if unsupported := source_dirs.keys() - parameters.keys():
        raise SystemExit(
            f"{options.name} does not take --{min(unsupported).removesuffix('_dir')}"
        )
    query_kwargs = {
        name: value for name, value in candidate_kwargs.items() if name in parameters
    }
    result_df = query(_get_session(), options.input, **query_kwargs, **source_dirs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _load(options: argparse.Namespace) -> None:
    """Load and validate CSV folders named drop_id=N, and publish those that pass, with scores if models are given."""
    spark = _get_session()
    lines_df = read_drop_files(spark, options.input)
    store = TableStore(spark, options.output)
    if options.models:
        registry = ModelRegistry(spark, options.models)
        text_model = pkgutil.resolve_name(options.text_model)
        release = run_drops(lines_df, store, registry, options.run_time, text_model)
    else:
        release = publish_gated_summaries(lines_df, store, options.run_time)
    get_drop_outcomes(release).groupBy("status").count().show()


def _train(options: argparse.Namespace) -> None:
    """Train, evaluate and promote both models."""
    spark = _get_session()
    ledger_df = get_valid_rows(
        add_quarantine_reasons(read_input(spark, options.input, options.run_time))
    )
    registry = ModelRegistry(spark, options.models)
    for name, version in train_on_ledger(
        ledger_df, registry, options.run_time.date(), options.evaluate
    ).items():
        outcome = (
            "is in production"
            if registry.production_version(name) == version
            else "had no rows and was shelved"
        )
        print(f"{name}: version {version} {outcome}")


def _promote(options: argparse.Namespace) -> None:
    """Promote any version of a model to production, for example to roll back."""
    ModelRegistry(_get_session(), options.models).promote(
        options.model, options.version
    )
    print(f"{options.model}: version {options.version} is in production")


def _daily(options: argparse.Namespace) -> None:
    """Run the daily job with the production models, or resume an interrupted run."""
    text_model = pkgutil.resolve_name(options.text_model)
    dirs = (options.input, options.output, options.models)
    post_run_options = {
        "namespace": options.namespace,
        "keep_bulk_tables": options.keep_bulk_tables,
    }
    run = DailyRun(
        _get_session(),
        *dirs,
        options.run_time,
        text_model,
        options.run_id,
        **post_run_options,
    )
    run.run()
    run.stage_report().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="remitwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        options = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for dir_option in dir_options:
            options.add_argument(f"--{dir_option}", required=True, metavar="FOLDER")
        if "input" in dir_options:
            options.add_argument(
                "--run-time", type=datetime.fromisoformat, required=action is not _query
            )
        return options

    add_command("list", _list)
    query = add_command("query", _query, "input")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="FOLDER", help="where a query that writes keeps its tables"
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    query.add_argument(
        "--models",
        metavar="FOLDER",
        help="score with these production models instead of training",
    )
    query.add_argument(
        "--published",
        metavar="FOLDER",
        help="serve from this published run instead of scoring",
    )
    load = add_command("load", _load, "input", "output")
    load.add_argument(
        "--models",
        metavar="FOLDER",
        help="score, explain and digest each drop with these models",
    )
    train = add_command("train", _train, "input", "models")
    train.add_argument(
        "--evaluate",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="cross-validate too",
    )
    promote = add_command("promote", _promote, "models")
    promote.add_argument("model", choices=(ANOMALY_DETECTOR, RISK_SCORER))
    promote.add_argument("version", type=int)
    run = add_command("daily", _daily, "input", "output", "models")
    run.add_argument("--run-id", help="a new id redoes a day that has been published")
    run.add_argument(
        "--namespace",
        help="give the run's views and tables lasting names in this catalog namespace",
    )
    run.add_argument(
        "--free-bulk-tables",
        dest="keep_bulk_tables",
        action="store_false",
        help="keep no input copy",
    )
    for subparser in (load, run):
        subparser.add_argument(
            "--text-model",
            default="remitwatch.models.text:ECHO_MODEL",
            metavar="MODULE:NAME",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("remitwatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
