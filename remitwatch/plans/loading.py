"""Loads file drops into the raw tables, validates them and publishes their vendor summaries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.dates import timestamp_ntz_literal
from remitwatch.functions.numbers import money_sum
from remitwatch.operators.joins import replace_by_key, union_all, semi_join, anti_join
from remitwatch.operators.quality import quality_report
from remitwatch.operators.staging import fill_defaults
from remitwatch.operators.warehouse import build_derived_relations
from remitwatch.plans.names import QUALITY_REPORT, QUARANTINE, SUMMARY
from remitwatch.schemas import MONEY, RAW_TABLES, Ledger
from remitwatch.sources.csv_files import read_ledger_files
from remitwatch.sources.drops import (
    FILE_KEY,
    LINE_KEY,
    ParsedDrops,
    check_load_constraints,
    parse_drops,
)
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import Snapshot, TableStore

CURRENT_LOADS = "current_loads"
LOAD_STATUS = "load_status"


class RejectedFilesError(ValueError):
    """Raised when input files violate a load constraint, in which case none of them is loaded."""


def load_ledger_files(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    store: TableStore | None = None,
) -> Ledger:
    """Load the four ledger tables from CSV files under the same constraints as a drop: keys, references, types, lengths.

    On any violation, the offending lines are quarantined in ``store``, if given, and the whole folder is rejected.
    """
    lines = read_ledger_files(spark, folder)
    parsed = parse_drops(lines)
    if parsed.files.isEmpty():
        raise RejectedFilesError(f"The files in {folder} are empty")
    violations = materialize(check_load_constraints(parsed))
    if violation_counts := sorted(
        violations.groupBy("file_name", "rule").count().collect()
    ):
        if store:
            store.publish(replace={QUARANTINE: _with_line_text(violations, lines)})
        details = ", ".join(
            f"{rule} in {file_name} ({count})"
            for file_name, rule, count in violation_counts
        )
        raise RejectedFilesError(f"The files in {folder} were refused: {details}")
    loaded_at = timestamp_ntz_literal(run_time)
    return Ledger(
        *(
            parsed.rows_of(table).drop("drop_id").withColumn("loaded_at", loaded_at)
            for table in RAW_TABLES
        )
    )


@scratch_scope()
def quarantine_violations(lines: DataFrame, store: TableStore) -> DataFrame:
    """Publish every load constraint violation with its offending line, and return the stored quarantine table."""
    violations = check_load_constraints(parse_drops(lines))
    return store.publish(
        replace={QUARANTINE: _with_line_text(materialize(violations), lines)}
    ).read(QUARANTINE)


def _with_line_text(violations: DataFrame, lines: DataFrame) -> DataFrame:
    # Filter the lines with a semi join first to avoid shuffling them when there are few violations.
    return violations.join(
        lines.join(violations, LINE_KEY, "left_semi"), LINE_KEY, "left"
    )


def _build_load_status(parsed: ParsedDrops, violations: DataFrame) -> DataFrame:
    rejected = violations.select(
        "drop_id", F.lit("rejected").alias("status")
    ).distinct()
    rows_read = parsed.lines.groupBy(*FILE_KEY).agg(F.count("*").alias("rows_read"))
    load_status = (
        parsed.files.select(*FILE_KEY)
        .join(rejected, "drop_id", "left")
        .join(rows_read, FILE_KEY, "left")
    )
    return fill_defaults(load_status, {"status": "loaded", "rows_read": 0})


def _get_drops_by_status(load_status: DataFrame, status: str) -> DataFrame:
    return load_status.filter(F.col("status") == status).select("drop_id").distinct()


@scratch_scope()
def load_drops(lines: DataFrame, store: TableStore, run_time: datetime) -> Snapshot:
    """Atomically replace each valid drop's rows in all four raw tables, and quarantine the invalid drops.

    Rows are appended with this load's number, and a small pointer table tracks the current load for each
    drop. A load therefore writes only the incoming data, regardless of how much is stored for other drops.
    """
    parsed = parse_drops(lines)
    previous_snapshot = store.latest()
    violations = materialize(check_load_constraints(parsed))
    load_status = materialize(_build_load_status(parsed, violations))
    loaded_drops = _get_drops_by_status(load_status, "loaded")

    load_no = F.lit(previous_snapshot.number + 1)
    current_loads = loaded_drops.withColumn("load_no", load_no)
    if CURRENT_LOADS in previous_snapshot:
        current_loads = replace_by_key(
            previous_snapshot.read(CURRENT_LOADS), loaded_drops, current_loads
        )
    audit_columns = {"loaded_at": timestamp_ntz_literal(run_time), "load_no": load_no}
    return store.publish(
        replace={
            CURRENT_LOADS: current_loads,
            LOAD_STATUS: load_status,
            QUARANTINE: _with_line_text(violations, lines),
        },
        append={
            table.name: semi_join(parsed.rows_of(table), loaded_drops).withColumns(
                audit_columns
            )
            for table in RAW_TABLES
        },
    )


def read_raw_ledger(snapshot: Snapshot) -> Ledger:
    """Read the current rows of every loaded drop, including their ``drop_id``."""
    current_loads = snapshot.read(CURRENT_LOADS)
    return Ledger(
        *(
            semi_join(snapshot.read(table.name), current_loads).drop("load_no")
            for table in RAW_TABLES
        )
    )


def read_last_load(snapshot: Snapshot) -> Ledger:
    """Read the rows written by the most recent load."""
    return Ledger(
        *(snapshot.read_last_writes(table.name).drop("load_no") for table in RAW_TABLES)
    )


def build_load_audit(snapshot: Snapshot) -> DataFrame:
    """Report the lines read, rows loaded and amount loaded for each delivered drop and file."""
    load_status = snapshot.read(LOAD_STATUS)
    loaded_rows = union_all(
        df.select(
            "drop_id",
            F.lit(table.file_name).alias("file_name"),
            (
                F.col(table.money_column)
                if table.money_column
                else F.lit(None).cast(MONEY)
            ).alias("money"),
        )
        for table, df in zip(RAW_TABLES, read_last_load(snapshot), strict=True)
    )
    totals = loaded_rows.groupBy(*FILE_KEY).agg(
        F.count("*").alias("rows_loaded"), money_sum("money").alias("amount_loaded")
    )
    return fill_defaults(
        load_status.join(totals, FILE_KEY, "left"),
        {"rows_loaded": 0, "amount_loaded": 0},
    )


def load_and_validate(
    lines: DataFrame, store: TableStore, run_time: datetime
) -> tuple[Snapshot, dict[str, DataFrame], DataFrame]:
    """Load the drops and quality-check those loaded. Return the snapshot, derived relations and passing drop ids."""
    snapshot = load_drops(lines, store, run_time)
    loaded_drops = _get_drops_by_status(snapshot.read(LOAD_STATUS), "loaded")
    ledger = read_last_load(snapshot)
    derived = build_derived_relations(
        ledger, run_time.date(), ["drop_id"], store_stats=True
    )
    report = quality_report({**ledger.by_name(), **derived}, scopes=loaded_drops)
    snapshot = store.publish(replace={QUALITY_REPORT: report})
    return (
        snapshot,
        derived,
        snapshot.read(QUALITY_REPORT).filter("gate_open").select("drop_id").distinct(),
    )


def replace_drop_rows(
    snapshot: Snapshot, drops: DataFrame, updates: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each table named in ``updates`` with its stored rows for ``drops`` replaced by the new rows."""
    return {
        name: replace_by_key(snapshot.read(name), drops, df) if name in snapshot else df
        for name, df in updates.items()
    }


@scratch_scope()
def publish_gated_summaries(
    lines: DataFrame, store: TableStore, run_time: datetime
) -> Snapshot:
    """Load the drops and replace the vendor summary of those that pass the quality gate."""
    snapshot, derived, passed_drops = load_and_validate(lines, store, run_time)
    return store.publish(
        replace=replace_drop_rows(
            snapshot,
            passed_drops,
            {SUMMARY: semi_join(derived["summary"], passed_drops)},
        )
    )


def get_drop_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each drop's status in the latest load: ``rejected``, ``blocked`` by the quality gate, or ``published``."""
    gate_results = (
        snapshot.read(QUALITY_REPORT).select("drop_id", "gate_open").distinct()
    )
    status = (
        F.when(F.col("gate_open"), "published")
        .when(~F.col("gate_open"), "blocked")
        .otherwise("rejected")
    )
    drops = snapshot.read(LOAD_STATUS).select("drop_id").distinct()
    return drops.join(gate_results, "drop_id", "left").select(
        "drop_id", status.alias("status")
    )


def join_vendors_to_outcomes(snapshot: Snapshot, vendors: DataFrame) -> DataFrame:
    """Return the ``vendors`` of each drop published in the latest load, plus a status-only row for its other drops."""
    published = vendors.withColumn("status", F.lit("published"))
    outcomes = get_drop_outcomes(snapshot)
    unmatched_outcomes = anti_join(
        outcomes, published.select(outcomes.columns).distinct()
    )
    return semi_join(published, outcomes).unionByName(
        unmatched_outcomes, allowMissingColumns=True
    )
