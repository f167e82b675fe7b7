"""Rebuild the warehouse and run the data quality gate that guards the downstream models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.operators.quality import quality_report
from remitwatch.operators.staging import stage_ledger
from remitwatch.operators.warehouse import build_derived_relations, create_empty_flags
from remitwatch.plans.names import ENRICHED, FLAGS, QUALITY_REPORT, STATS, SUMMARY
from remitwatch.schemas import Ledger
from remitwatch.sources.scratch import scratch_scope
from remitwatch.sources.store import Snapshot, TableStore


class QualityGateError(RuntimeError):
    """Raised when a blocking data quality check fails."""


@scratch_scope()
def build_warehouse(
    raw: Ledger,
    store: TableStore,
    as_of: date,
    enriched: DataFrame | None = None,
    stats_from: DataFrame | None = None,
) -> Snapshot:
    """Publish an unscored vendor summary and an empty flag table, and register six temp views in this session.

    The vendor statistics view is backed by a stored table, so the payments are aggregated only once.
    Pass ``enriched`` if the enriched payments are already materialized, or ``stats_from`` if only the input to the
    statistics is.
    """
    staged = stage_ledger(raw)
    derived = build_derived_relations(
        staged, as_of, enriched=enriched, store_stats=True, stats_from=stats_from
    )
    tables = {
        STATS: derived["stats"],
        SUMMARY: derived["summary"],
        FLAGS: create_empty_flags(store.spark),
    }
    snapshot = store.publish(replace=tables)

    views = {f"staged_{name}": df for name, df in staged.by_name().items()}
    for name, df in {
        **views,
        ENRICHED: derived["enriched"],
        STATS: snapshot.read(STATS),
    }.items():
        df.createOrReplaceTempView(name)
    return snapshot


def run_quality_gate(
    ledger: Ledger,
    derived: Mapping[str, DataFrame],
    store: TableStore,
    stored: bool = False,
) -> Snapshot:
    """Publish the full quality report for a ledger and its ``build_derived_relations`` output, even if checks fail.

    Set ``stored`` if all of the relations are materialized, which makes the key checks cheaper.
    """
    return store.publish(
        replace={
            QUALITY_REPORT: quality_report(
                {**ledger.by_name(), **derived}, stored=stored
            )
        }
    )


def enforce_quality_gate(snapshot: Snapshot) -> None:
    """Raise ``QualityGateError`` if the snapshot has a quality report with errors. Warnings are non-blocking."""
    if QUALITY_REPORT in snapshot:
        failed_checks = snapshot.read(QUALITY_REPORT).filter(F.col("status") == "error")
        if errors := sorted(
            failed_checks.groupBy("relation", "column_name", "check_type")
            .sum("failures")
            .collect()
        ):
            messages = (
                f"{check_type} on {relation}.{column} ({failures})"
                for relation, column, check_type, failures in errors
            )
            raise QualityGateError(f"Quality checks failed: {', '.join(messages)}")
