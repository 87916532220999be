"""Run the document job, inspect its tables, or run one query on a folder of Parquet tables."""

import argparse
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docledger.plans.job import CORRECTIONS_TABLE, DocumentJob
from docledger.plans.review import (
    PAYMENT_TABLE,
    REVIEW_TABLE,
    publish_payment_run,
    publish_review_table,
)
from docledger.plans.tables import TABLES
from docledger.plans.target import DEFAULT_TARGET, Settings, Target, read_config
from docledger.queries.catalog import all_queries
from docledger.session import build_session
from docledger.sources.changes import ChangeTable
from docledger.sources.vocabulary import Vocabulary


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", default="docledger.toml", help="default: %(default)s"
    )
    common.add_argument("--target", default=DEFAULT_TARGET, help="default: %(default)s")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    update = add_command("update", _update, common)
    update.add_argument(
        "--through", choices=TABLES, metavar="TABLE", help="stop after this table"
    )
    update.add_argument(
        "--force", action="store_true", help="recompute gold even if it is current"
    )
    scope = add_command("refresh", _refresh, common).add_mutually_exclusive_group(
        required=True
    )
    scope.add_argument("--tables", nargs="+", choices=TABLES, metavar="TABLE")
    scope.add_argument(
        "--all", action="store_true", help="also parse and extract every file again"
    )
    add_command("status", _status, common)
    add_command("review", _review, common)
    add_command("correct", _correct, common).add_argument(
        "reviews", help="a Parquet or CSV table"
    )
    add_command("reextract", _reextract, common)
    add_command("erase", _erase, common).add_argument(
        "ids", help="a Parquet or CSV table"
    )
    add_command("pay", _pay, common).add_argument("run_date", type=date.fromisoformat)
    superseded = add_command("superseded", _superseded, common)
    superseded.add_argument(
        "results", nargs="*", help="result folders of streaming jobs"
    )
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("data_dir", help="a folder of <table>.parquet files")
    query.add_argument(
        "--output", help="a new folder for the whole result; else a few rows print"
    )
    return parser


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process new files and recompute gold."""
    _build_job(spark, options).update(options.through, only_if_new=not options.force)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reset tables and rebuild them from their inputs."""
    job = _build_job(spark, options)
    job.refresh(job.tables if options.all else options.tables)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the control totals of the stored tables."""
    job = _build_job(spark, options)
    if stored_tables := job.attach():
        job.control_totals(stored_tables).show(len(stored_tables), truncate=False)
    else:
        print("nothing is stored yet")


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the table of rejected documents."""
    job = _build_job(spark, options)
    job.attach()
    documents = job.read("silver_documents")
    rejected = publish_review_table(documents, job.target, job.settings.tolerance)
    print(f"{rejected.count()} rejected rows")


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply manual reviews to the silver and gold tables."""
    _build_job(spark, options).apply_reviews(_read_table(spark, options.reviews))


def _reextract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Re-extract rejected documents using the currently configured vocabulary."""
    job = _build_job(spark, options)
    job.reextract_rejected(job.settings.vocabulary)


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Permanently remove documents from all tables and list old folders that you must delete."""
    for folder in _build_job(spark, options).erase(_read_table(spark, options.ids)):
        print(folder)


def _pay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the table of proposed payments."""
    job = _build_job(spark, options)
    job.attach()
    documents = job.read("silver_documents")
    decisions = publish_payment_run(
        documents, job.target, options.run_date, job.settings.tolerance
    )
    decisions.groupBy("decision").count().show()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of old table versions, which may be deleted."""
    warehouse = _build_job(spark, options).warehouse
    for table in (*TABLES, CORRECTIONS_TABLE, REVIEW_TABLE, PAYMENT_TABLE):
        for folder in warehouse.superseded_folders(table):
            print(folder)
    for path in options.results:
        for folder in ChangeTable.open(spark, path).superseded_folders():
            print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query."""
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_job(spark: SparkSession, options: argparse.Namespace) -> DocumentJob:
    config = read_config(options.config)
    target = Target.from_config(config, options.target)
    return DocumentJob(spark, target, _load_settings(spark, config.get("settings", {})))


def _load_settings(spark: SparkSession, raw_settings: Mapping) -> Settings:
    """Load settings, resolving vocabulary table paths and ``module:name`` decoders and models."""
    values = dict(raw_settings)
    if "vocabulary" in values:
        tables = {
            name: _read_table(spark, path)
            for name, path in values["vocabulary"].items()
        }
        values["vocabulary"] = Vocabulary.from_tables(**tables)
    for name in values.keys() & {"decoders", "scan_decoder", "model"}:
        values[name] = pkgutil.resolve_name(values[name])
    return Settings(**values)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
