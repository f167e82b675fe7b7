"""Default dates and helpers shared by the entry points."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from remitwatch.operators.features import payment_features
from remitwatch.operators.grading import compute_rule_grades
from remitwatch.operators.patterns import rule_flags
from remitwatch.operators.vendor_reports import join_vendor_grades
from remitwatch.operators.warehouse import enrich_payments
from remitwatch.session import ensure_min_parallelism
from remitwatch.sources.scratch import create_scratch_folder
from remitwatch.sources.store import TableStore
from remitwatch.sources.tables import read_table, read_tables

# Entry points never read the system clock. They use these defaults unless the caller overrides them.
RUN_TIME = datetime(2024, 6, 30, 6)
AS_OF = RUN_TIME.date()
LAST_YEAR_END = date(2023, 12, 31)
HISTORY_START = date(2022, 1, 1)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or create_scratch_folder(spark, "output")


def create_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, resolve_output_dir(spark, output_dir))


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_payments(*read_tables(spark, data_dir, "payments", "invoices"))


def compute_features_from_scan(
    payments: DataFrame, invoices: DataFrame, *carried: str
) -> DataFrame:
    """Compute payment features from a file scan, repartitioning as needed to use all cores even with few files."""
    return payment_features(
        enrich_payments(ensure_min_parallelism(payments), invoices), payments, *carried
    )


def read_payment_features(
    spark: SparkSession, data_dir: str, *carried: str
) -> DataFrame:
    return compute_features_from_scan(
        *read_tables(spark, data_dir, "payments", "invoices"), *carried
    )


def read_grades(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return compute_rule_grades(
        read_enriched(spark, data_dir),
        read_table(spark, data_dir, "vendor_master"),
        as_of,
    )


def read_graded_vendors(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return join_vendor_grades(
        read_table(spark, data_dir, "vendor_master"),
        read_grades(spark, data_dir, as_of),
    )


def read_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_flags(read_table(spark, data_dir, "payments"))
