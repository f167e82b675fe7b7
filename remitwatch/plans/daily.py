"""The daily job: load, transform, quality gate, score, explain and digest."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.dates import timestamp_ntz_literal
from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.models.risk_forest import VendorRiskModel
from remitwatch.models.text import ECHO_MODEL, TextModel
from remitwatch.operators.briefs import build_model_portfolio
from remitwatch.operators.features import (
    derive_payment_features,
    with_vendor_aggregates,
)
from remitwatch.operators.quality import (
    get_valid_rows,
    add_quarantine_reasons,
    get_quarantined_rows,
)
from remitwatch.operators.scores import FLAG_DETAIL_COLUMNS, FLAG_DISPLAY_COLUMNS
from remitwatch.operators.warehouse import (
    enrich_payments,
    build_enriched_view,
    build_vendor_profiles,
)
from remitwatch.plans import scoring
from remitwatch.plans.catalog import register_catalog_tables
from remitwatch.plans.digest import compose_digest, build_digest_log_rows
from remitwatch.plans.loading import load_ledger_files
from remitwatch.plans.names import (
    DIGEST_LOG,
    ENRICHED,
    FLAGS,
    QUALITY_REPORT,
    QUARANTINE,
    STATS,
    SUMMARY,
    MAX_ANOMALY_SCORES,
)
from remitwatch.plans.training import train_models
from remitwatch.plans.warehouse import (
    build_warehouse,
    enforce_quality_gate,
    run_quality_gate,
)
from remitwatch.schemas import PAYMENTS, RAW_TABLES, TABLE_SCHEMAS, Ledger
from remitwatch.session import create_local_df, ensure_min_parallelism
from remitwatch.sources.scratch import scratch_scope
from remitwatch.sources.store import Snapshot, TableStore
from remitwatch.sources.tables import table_exists, read_ledger, read_table

STAGES = ("load", "transform", "gate", "score", "explain", "digest")
FLAGS_WRITTEN_CHECKPOINT = "flags written"
# Working tables that are as large as the run's input.
BULK_TABLES = (*(table.name for table in RAW_TABLES), ENRICHED)

log = logging.getLogger(__name__)


@dataclass
class DailyRun:
    """A resumable run of the daily job.

    Stages write to ``output_dir/runs/<run id>``, which also records their attempts and status.
    Consumers read ``output_dir/published``, where the summary, flags and digest log are committed atomically
    at the end of the run. The run id defaults to the run time; pass a new one to rerun a completed day.

    If ``namespace`` is set, a completed run is also registered in the catalog. If ``keep_bulk_tables`` is false,
    the run deletes its copies of the input after publishing.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    models_dir: str
    run_time: datetime
    text_model: TextModel = ECHO_MODEL
    run_id: str | None = None
    on_progress: Callable[[str], None] = log.info
    namespace: str | None = None
    keep_bulk_tables: bool = True

    def __post_init__(self) -> None:
        if self.namespace and not self.keep_bulk_tables:
            raise ValueError(
                "The views of a namespace read the run's bulk tables, which must therefore be kept"
            )
        self.run_id = self.run_id or f"{self.run_time:%Y%m%dT%H%M%S}"
        self.registry = ModelRegistry(self.spark, self.models_dir)
        self.work = TableStore(self.spark, f"{self.output_dir}/runs/{self.run_id}")
        self.published = TableStore(self.spark, f"{self.output_dir}/published")

    def run(self) -> Snapshot:
        """Run any incomplete stages and return the latest published snapshot."""
        self._run_through(STAGES[-1])
        published_snapshot = self.published.latest()
        if self.namespace and published_snapshot.notes["run_id"] == self.run_id:
            register_catalog_tables(
                self.namespace, self.work.latest(), published_snapshot
            )
        if not self.keep_bulk_tables:
            self.work.publish(notes={"loaded_rows": self._output_counts("load")[0]})
            self.work.discard(BULK_TABLES)
        return published_snapshot

    def train_models(self, evaluate: bool = True) -> dict[str, int]:
        """Run through the quality gate and train both models on the validated data. Required before the first ``run``."""
        self._run_through("gate")
        return train_models(
            self._payment_features,
            _read_release_profiles(self.work.latest()),
            self.registry,
            evaluate,
        )

    def _run_through(self, last_stage: str) -> None:
        stage_fns = (
            self._load,
            self._transform,
            self._gate,
            self._score,
            self._explain,
            self._digest,
        )
        for stage, stage_fn in zip(
            STAGES[: STAGES.index(last_stage) + 1], stage_fns, strict=False
        ):
            state = self._record_of(stage)
            if state["status"] == "done":
                continue
            state = {"attempts": state["attempts"] + 1, "status": "running"}
            snapshot = self.work.publish(notes={stage: state})
            try:
                self.on_progress(f"{stage} begun")
                with scratch_scope():
                    stage_fn(snapshot)
            except Exception:
                self.work.publish(notes={stage: {**state, "status": "failed"}})
                raise
            self.work.publish(notes={stage: {**state, "status": "done"}})

    def _record_of(self, stage: str) -> dict:
        return self.work.latest().notes.get(stage, {"attempts": 0, "status": "pending"})

    def _version_of(self, model_name: str) -> int:
        """Return the model's production version, pinned on first use so that a restart cannot mix versions."""
        notes = self.work.latest().notes
        if model_name not in notes:
            notes = self.work.publish(
                notes={model_name: self.registry.production_version(model_name)}
            ).notes
        return notes[model_name]

    @cached_property
    def _risk_model(self) -> VendorRiskModel:
        return self.registry.load(RISK_SCORER, self._version_of(RISK_SCORER))

    def _payment_features(self) -> DataFrame:
        return derive_payment_features(self.work.read(ENRICHED), *FLAG_DISPLAY_COLUMNS)

    def _load(self, _: Snapshot) -> None:
        checked = add_quarantine_reasons(
            read_input(self.spark, self.input_dir, self.run_time, self.work)
        )
        loaded_at = timestamp_ntz_literal(self.run_time)
        valid_tables = {
            name: df.withColumn("loaded_at", loaded_at)
            for name, df in get_valid_rows(checked).by_name().items()
        }
        self.work.publish(
            replace={**valid_tables, QUARANTINE: get_quarantined_rows(checked)}
        )

    def _transform(self, snapshot: Snapshot) -> None:
        # The warehouse, quality gate and anomaly detector share one stored copy. Joining the vendor aggregates leaves
        # its payments clustered by vendor, so computing the statistics shuffles very little data.
        ledger = _read_release_ledger(snapshot)
        enriched = build_enriched_view(
            enrich_payments(ensure_min_parallelism(ledger.payments), ledger.invoices)
        )
        stored = self.work.publish(
            replace={ENRICHED: with_vendor_aggregates(enriched, ledger.payments)}
        ).read(ENRICHED)
        build_warehouse(ledger, self.work, self.run_time.date(), stored)

    def _gate(self, snapshot: Snapshot) -> None:
        derived = {
            "enriched": snapshot.read(ENRICHED),
            "stats": snapshot.read(STATS),
            "summary": snapshot.read(SUMMARY),
        }
        enforce_quality_gate(
            run_quality_gate(
                _read_release_ledger(snapshot), derived, self.work, stored=True
            )
        )

    def _score(self, snapshot: Snapshot) -> None:
        if MAX_ANOMALY_SCORES not in snapshot:
            detector = self.registry.load(
                ANOMALY_DETECTOR, self._version_of(ANOMALY_DETECTOR)
            )
            scored = scoring.score_payments(
                self._payment_features(), detector, if_outlier=FLAG_DETAIL_COLUMNS
            )
            scoring.replace_flags(scored, self.work, self.run_time)
            self.on_progress(FLAGS_WRITTEN_CHECKPOINT)
        scoring.score_vendors(
            _read_release_profiles(snapshot), self._risk_model, self.work, self.run_time
        )

    def _explain(self, snapshot: Snapshot) -> None:
        explanations = scoring.explain_high_risk(
            _read_release_profiles(snapshot), self._risk_model, self.work
        )
        scoring.log_attributions(
            explanations, self.registry, self._version_of(RISK_SCORER)
        )

    def _digest(self, snapshot: Snapshot) -> None:
        results = {name: snapshot.read(name) for name in (SUMMARY, STATS, FLAGS)}
        if "narrative" not in snapshot.notes:
            portfolio = build_model_portfolio(*results.values())
            snapshot = self.work.publish(
                notes={"narrative": compose_digest(portfolio, self.text_model)}
            )

        published_snapshot = self.published.latest()
        if published_snapshot.notes.get("run_id") == self.run_id:
            return
        if published_snapshot.notes.get("run_time", "") > self.run_time.isoformat():
            raise RuntimeError(
                f"A later run, {published_snapshot.notes['run_id']}, has been published already"
            )
        seed_log = _read_previous_digests(self.spark, self.input_dir)
        self.published.publish(
            replace=results,
            append={
                DIGEST_LOG: build_digest_log_rows(
                    published_snapshot,
                    seed_log,
                    snapshot.notes["narrative"],
                    self.run_time,
                )
            },
            notes={"run_id": self.run_id, "run_time": self.run_time.isoformat()},
        )

    def stage_report(self) -> DataFrame:
        """Return one row per stage with its attempts, status and, once it is done, output row counts."""
        rows = []
        for position, stage in enumerate(STAGES, start=1):
            state = self._record_of(stage)
            counts = (
                self._output_counts(stage)
                if state["status"] == "done"
                else (None, None)
            )
            rows.append((stage, position, state["attempts"], state["status"], *counts))
        schema = "stage string, position int, attempts int, status string, rows_out bigint, model_rows bigint"
        return create_local_df(self.spark, rows, schema)

    def _output_counts(self, stage: str) -> tuple[int | None, int | None]:
        """Return a stage's output row counts as (model-independent, model-dependent)."""
        snapshot = self.work.latest()
        match stage:
            case "load" if "loaded_rows" in snapshot.notes:
                return snapshot.notes["loaded_rows"], None
            case "load":
                return sum(df.count() for df in _read_release_ledger(snapshot)), None
            case "transform":
                return snapshot.read(SUMMARY).count(), None
            case "gate":
                return snapshot.read(QUALITY_REPORT).count(), None
            case "score":
                return (
                    snapshot.read(SUMMARY).dropna(subset="scored_at").count(),
                    snapshot.read(FLAGS).count(),
                )
            case "explain":
                return (
                    None,
                    snapshot.read(SUMMARY)
                    .filter(F.col("shap_values").isNotNull())
                    .count(),
                )
        return None, int(snapshot.notes["narrative"] is not None)


def read_input(
    spark: SparkSession,
    input_dir: str,
    run_time: datetime,
    store: TableStore | None = None,
) -> Ledger:
    """Read the four ledger tables from Parquet, falling back to CSV files validated against the load constraints."""
    if table_exists(spark, input_dir, PAYMENTS.name):
        return read_ledger(spark, input_dir)
    return load_ledger_files(spark, input_dir, run_time, store)


def _read_previous_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    if table_exists(spark, input_dir, DIGEST_LOG):
        return read_table(spark, input_dir, DIGEST_LOG)
    return create_local_df(spark, [], TABLE_SCHEMAS[DIGEST_LOG])


def _read_release_ledger(snapshot: Snapshot) -> Ledger:
    return Ledger(*(snapshot.read(table.name) for table in RAW_TABLES))


def _read_release_profiles(snapshot: Snapshot) -> DataFrame:
    return build_vendor_profiles(
        snapshot.read(STATS), _read_release_ledger(snapshot).vendor_master
    )
