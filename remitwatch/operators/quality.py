"""Data quality checks. Each ``check_*`` returns its violations and passes when the result is empty."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch import policy
from remitwatch.functions.constants import nested_literal
from remitwatch.functions.dates import timestamp_ntz_literal
from remitwatch.functions.numbers import coalesce_zero
from remitwatch.operators.joins import balanced_lookup, lookup_join, union_all
from remitwatch.operators.uniqueness import verify_unique_by_hash
from remitwatch.schemas import (
    INVOICES,
    PAYMENTS,
    PURCHASE_ORDERS,
    RAW_TABLES,
    VENDORS,
    Ledger,
    RawTable,
)
from remitwatch.session import run_concurrently, can_broadcast
from remitwatch.sources.scratch import materialize

ACCEPTED_VALUES = {
    (VENDORS.name, "credit_tier"): policy.CREDIT_TIERS,
    (PURCHASE_ORDERS.name, "status"): policy.ORDER_STATUSES,
    (INVOICES.name, "status"): policy.INVOICE_STATUSES,
}
# The column that the quality gate requires to be non-null in each table, besides the primary key.
REQUIRED_COLUMNS = {
    VENDORS.name: "category",
    PURCHASE_ORDERS.name: "vendor_id",
    INVOICES.name: "vendor_id",
    PAYMENTS.name: "vendor_id",
}
ROW_LEVEL_CHECKS = ("not_null", "range")
QUARANTINE_REASON_COLUMN = "set_aside_reason"
VENDOR_CHILD_TABLES = (PURCHASE_ORDERS, INVOICES, PAYMENTS)


@dataclass(frozen=True)
class Check:
    """A check on one column. ``values`` holds the accepted values or range; ``parent`` is the referenced relation."""

    relation: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    severity: str = "error"


_PRIMARY_KEYS = {
    **{table.name: table.key for table in RAW_TABLES},
    "enriched": "payment_id",
    "stats": "vendor_id",
    "summary": "vendor_id",
}
GATE_CHECKS = (
    *(
        Check(relation, key, kind)
        for relation, key in _PRIMARY_KEYS.items()
        for kind in ("unique", "not_null")
    ),
    *(
        Check(relation, column, "not_null")
        for relation, column in REQUIRED_COLUMNS.items()
    ),
    *(
        Check(table.name, "vendor_id", "relationship", parent=VENDORS.name)
        for table in VENDOR_CHILD_TABLES
    ),
    Check(VENDORS.name, "credit_tier", "accepted_values", policy.CREDIT_TIERS),
    Check(
        "enriched", "days_late", "range", policy.VALID_LATENESS_RANGE, severity="warn"
    ),
)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values with their row counts."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_relationship(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null ``key`` has no match in the parent.

    The distinct keys are checked first. There are usually few orphan keys, in which case no child row is shuffled.
    """
    non_null_df = child_df.dropna(subset=key)
    orphan_keys_df = materialize(
        non_null_df.select(key).distinct().join(parent_df.select(key), key, "left_anti")
    )
    return balanced_lookup(
        non_null_df, orphan_keys_df, [key], F.struct(*child_df.columns), "left_semi"
    ).select(child_df.columns)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null values not in ``accepted_values``, with their row counts."""
    invalid_df = df.filter(~F.col(column).isin(*accepted_values))
    return invalid_df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )


def check_range(
    df: DataFrame, column: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return the rows whose value is non-null and out of bounds."""
    return df.filter(~F.col(column).between(lower_bound, upper_bound))


def check_freshness(df: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the row count, latest load time, age and status. An empty table has status ``error``."""
    age_seconds = (timestamp_ntz_literal(now) - F.max("loaded_at")).cast("bigint")
    status = (
        F.when(age_seconds <= policy.STALE_WARNING_HOURS * 3600, "pass")
        .when(age_seconds <= policy.STALE_ERROR_HOURS * 3600, "warn")
        .otherwise("error")
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.max("loaded_at").alias("newest_loaded_at"),
        age_seconds.alias("age_seconds"),
        status.alias("status"),
    )


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "*")


def _format_violations(
    violations_df: DataFrame, table: RawTable, column: str, detail: Column | str
) -> DataFrame:
    formatted_df = violations_df.select(
        F.col(table.key).alias("row_id"), F.lit(column).alias("column_name"), detail
    )
    return _with_table_name(table.name, formatted_df)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        _with_table_name(name, df.agg(F.count("*").alias("row_count")))
        for name, df in tables.items()
    )


def check_source_freshness(ledger: Ledger, now: datetime) -> DataFrame:
    return union_all(
        _with_table_name(name, check_freshness(df, now))
        for name, df in ledger.by_name().items()
    )


def find_missing_required_values(ledger: Ledger) -> DataFrame:
    """Return every row with a null in its table's required column."""
    return union_all(
        _format_violations(
            check_not_null(df, REQUIRED_COLUMNS[table.name]),
            table,
            REQUIRED_COLUMNS[table.name],
            "loaded_at",
        )
        for table, df in zip(RAW_TABLES, ledger, strict=True)
    )


def find_orphan_references(ledger: Ledger) -> DataFrame:
    """Return every foreign key reference that has no matching parent row."""
    tables = ledger.by_name()

    def find_orphans(child: RawTable, parent: RawTable) -> DataFrame:
        references_df = tables[child.name].select(child.key, parent.key)
        orphans_df = check_relationship(references_df, tables[parent.name], parent.key)
        return _format_violations(
            orphans_df, child, parent.key, F.col(parent.key).alias("missing_id")
        )

    tasks = [
        partial(find_orphans, child, parent)
        for child in RAW_TABLES
        for parent in child.parents
    ]
    return union_all(run_concurrently(ledger.payments.sparkSession, tasks))


def find_invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every invalid credit tier and status value."""
    return union_all(
        check_accepted_values(tables[name], column, accepted_values).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for (name, column), accepted_values in ACCEPTED_VALUES.items()
    )


def quality_report(
    relations: Mapping[str, DataFrame],
    checks: Sequence[Check] = GATE_CHECKS,
    scopes: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return one row per check with its failure count, its status and ``gate_open``, true if no check is an error.

    With ``scopes``, such as a table of drop ids, a full report is produced for each scope. Set ``stored`` if the
    relations are materialized and cheap to rescan: a large one is then grouped by key only if it has duplicate hashes.
    """
    scope_columns = scopes.columns if scopes is not None else []
    check_groups = defaultdict(dict)
    for idx, check in enumerate(checks):
        check_groups[check.relation, _choose_grouping_column(check, checks)][
            idx
        ] = check
    passed_checks = _precheck_uniqueness(relations, checks) if stored else ()
    failure_dfs = [
        _count_failures(relations, *target, group, scope_columns, passed_checks)
        for target, group in check_groups.items()
    ]
    if scopes is not None:
        # Add a placeholder row so that scopes with no failures still get a report.
        failure_dfs.append(
            scopes.withColumns({"number": F.lit(0), "failures": F.lit(0)})
        )

    check_index = F.col("number")
    failures = F.col("failures")
    failure_totals = F.array(
        *(F.sum(F.when(check_index == i, failures)) for i in range(len(checks)))
    )
    check_schema = (
        "struct<relation string, column string, kind string, severity string>"
    )
    results = F.zip_with(
        nested_literal([asdict(check) for check in checks], f"array<{check_schema}>"),
        failure_totals,
        lambda check, failure_count: F.struct(
            check["relation"].alias("relation"),
            check["column"].alias("column_name"),
            check["kind"].alias("check_type"),
            coalesce_zero(failure_count).alias("failures"),
            F.when(failure_count > 0, check["severity"])
            .otherwise("pass")
            .alias("status"),
        ),
    )
    gate_open = ~F.array_contains("results.status", "error")
    reports_df = (
        union_all(failure_dfs).groupBy(*scope_columns).agg(results.alias("results"))
    )
    return reports_df.select(
        *scope_columns, F.inline("results"), gate_open.alias("gate_open")
    )


def _choose_grouping_column(check: Check, checks: Sequence[Check]) -> str:
    """Return the column to group by for a check. Row-level checks reuse an existing aggregation where possible."""
    group_columns = [
        other.column
        for other in checks
        if other.relation == check.relation and other.kind not in ROW_LEVEL_CHECKS
    ]
    return (
        check.column
        if check.column in group_columns or not group_columns
        else group_columns[0]
    )


def _precheck_uniqueness(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[Check]:
    """Return the uniqueness checks on large relations that a hash comparison proves will pass."""
    expensive_checks = [
        check
        for check in checks
        if check.kind == "unique" and not can_broadcast(relations[check.relation])
    ]
    unique_flags = verify_unique_by_hash(
        [relations[check.relation].select(check.column) for check in expensive_checks]
    )
    return [
        check
        for check, is_unique in zip(expensive_checks, unique_flags, strict=True)
        if is_unique
    ]


def _count_failures(
    relations: Mapping[str, DataFrame],
    relation: str,
    column: str,
    checks: Mapping[int, Check],
    scope_columns: Sequence[str],
    passed_checks: Collection[Check],
) -> DataFrame:
    """Count failures for several checks in one aggregation by ``column``, which reduces a hot key to a single row."""
    count_aggs = [
        _failure_count_agg(check).cast("bigint").alias(f"check_{idx}")
        for idx, check in checks.items()
    ]
    is_candidate = reduce(
        or_,
        (
            _candidate_row_filter(check)
            for check in checks.values()
            if check not in passed_checks
        ),
        F.lit(False),
    )
    counts_df = (
        relations[relation]
        .filter(is_candidate)
        .groupBy(*scope_columns, column)
        .agg(*count_aggs)
    )
    for idx, check in checks.items():
        if check.kind == "relationship":
            parent_keys_df = (
                relations[check.parent]
                .select(*scope_columns, column)
                .distinct()
                .withColumn("is_known", F.lit(True))
            )
            orphan_count = F.when(F.col("is_known").isNull(), F.col(f"check_{idx}"))
            counts_df = counts_df.join(
                parent_keys_df, [*scope_columns, column], "left"
            ).withColumn(f"check_{idx}", orphan_count)
            counts_df = counts_df.drop("is_known")
    results = [
        F.struct(F.lit(i).alias("number"), F.col(f"check_{i}").alias("failures"))
        for i in checks
    ]
    return counts_df.select(*scope_columns, F.inline(F.array(*results))).filter(
        F.col("failures") > 0
    )


def _candidate_row_filter(check: Check) -> Column:
    """Return a predicate for the rows a check needs: failing rows for row-level checks, otherwise all rows."""
    value = F.col(check.column)
    match check.kind:
        case "not_null":
            return value.isNull()
        case "range":
            return ~value.between(*check.values)
    return F.lit(True)


def _failure_count_agg(check: Check) -> Column:
    """Return an aggregate of a check's failures per group. Relationship counts apply only to orphan keys."""
    value = F.col(check.column)
    match check.kind:
        case "unique":
            return F.count(value) > 1
        case "not_null" | "range":
            return F.count_if(_candidate_row_filter(check))
        case "relationship":
            return F.count(value)
        case "accepted_values":
            return F.bool_or(~value.isin(*check.values))
    raise ValueError(f"Unknown kind of check: {check.kind!r}")


def add_quarantine_reasons(ledger: Ledger) -> Ledger:
    """Add ``set_aside_reason`` to all four tables: why a row would fail the quality gate, or null if it is valid.

    The invalid vendor ids are computed and materialized first. There are usually few, in which case the large
    tables are joined to them without a shuffle.
    """
    vendor_reason = F.when(F.col("category").isNull(), "missing_category").when(
        ~F.col("credit_tier").isin(*policy.CREDIT_TIERS), "unaccepted_credit_tier"
    )
    vendors_df, *child_dfs = ledger
    referenced_ids_df = union_all(df.select("vendor_id") for df in child_dfs).distinct()
    validity_df = referenced_ids_df.join(
        vendors_df.select("vendor_id", vendor_reason.isNull().alias("is_kept")),
        "vendor_id",
        "left",
    )
    child_reason = (
        F.when(F.col("vendor_id").isNull(), "missing_vendor")
        .when(F.col("is_kept").isNull(), "unknown_vendor")
        .when(~F.col("is_kept"), "vendor_set_aside")
    )
    invalid_ids_df = materialize(
        validity_df.select(
            "vendor_id", child_reason.alias(QUARANTINE_REASON_COLUMN)
        ).dropna(subset=QUARANTINE_REASON_COLUMN)
    )
    annotated_dfs = (
        lookup_join(df, invalid_ids_df, ["vendor_id"], match_nulls=True)
        for df in child_dfs
    )
    return Ledger(
        vendors_df.withColumn(QUARANTINE_REASON_COLUMN, vendor_reason), *annotated_dfs
    )


def get_valid_rows(annotated_ledger: Ledger) -> Ledger:
    return Ledger(
        *(
            df.filter(F.col(QUARANTINE_REASON_COLUMN).isNull()).drop(
                QUARANTINE_REASON_COLUMN
            )
            for df in annotated_ledger
        )
    )


def get_quarantined_rows(annotated_ledger: Ledger) -> DataFrame:
    """Return the rows that ``get_valid_rows`` excludes, each with its quarantine reason and its content as JSON."""
    return union_all(
        df.filter(F.col(QUARANTINE_REASON_COLUMN).isNotNull()).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            F.col(QUARANTINE_REASON_COLUMN).alias("reason"),
            F.to_json(F.struct(*table.columns, "loaded_at")).alias("content"),
        )
        for table, df in zip(RAW_TABLES, annotated_ledger, strict=True)
    )
