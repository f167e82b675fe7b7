"""Training and scoring on the same data directory in a single run, the default for the model entry points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from remitwatch.models.isolation_forest import IsolationForestModel
from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.models.risk_forest import VendorRiskModel
from remitwatch.operators.features import RECORDED_COLUMNS, extract_recorded_payments
from remitwatch.operators.scores import FLAG_DISPLAY_COLUMNS, normalize_anomaly_score
from remitwatch.operators.warehouse import build_vendor_profiles
from remitwatch.plans import scoring, training
from remitwatch.plans.names import STATS
from remitwatch.plans.serving import PublishedRun
from remitwatch.plans.warehouse import build_warehouse
from remitwatch.queries.common import (
    RUN_TIME,
    resolve_output_dir,
    read_payment_features,
)
from remitwatch.session import run_concurrently
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import Snapshot, TableStore
from remitwatch.sources.tables import read_ledger, read_table


class Workspace:
    """A model registry and a warehouse in one output directory. Models are always loaded from the registry before use.

    If ``models_dir`` is set, the production models there are used and training is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        run_time: datetime = RUN_TIME,
        models_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time
        self._trains = models_dir is None
        root = resolve_output_dir(spark, output_dir)
        self.registry = ModelRegistry(spark, models_dir or f"{root}/models")
        self.store = TableStore(spark, root)

    def payment_features(
        self, carried: Sequence[str] = FLAG_DISPLAY_COLUMNS
    ) -> DataFrame:
        return materialize(read_payment_features(self.spark, self.data_dir, *carried))

    def vendor_profiles(self) -> DataFrame:
        return training.materialize_vendor_profiles(
            read_ledger(self.spark, self.data_dir), self.run_time.date()
        )

    def detector(self, features: DataFrame) -> IsolationForestModel:
        if self._trains:
            training.train_anomaly_detector(features, self.registry)
        return self.registry.load(ANOMALY_DETECTOR)

    def risk_model(self, profiles: DataFrame) -> VendorRiskModel:
        if self._trains:
            training.train_risk_classifier(profiles, self.registry, evaluate=False)
        return self.registry.load(RISK_SCORER)

    def score_payments(self, features: DataFrame | None = None) -> DataFrame:
        """Score payments for anomalies. When training, reuse the scores materialized to compute the cutoff."""
        features = self.payment_features() if features is None else features
        if not self._trains:
            return scoring.score_payments(features, self.detector(features))
        location = self.registry.new_location(ANOMALY_DETECTOR)
        training_run, scored_df = training.fit_anomaly_detector(
            features, location, scoring.get_passthrough_columns(features)
        )
        self.registry.register(ANOMALY_DETECTOR, training_run)
        return normalize_anomaly_score(
            self.registry.load(ANOMALY_DETECTOR).apply_cutoff(scored_df)
        )

    @scratch_scope()
    def flag_payments(self) -> Snapshot:
        return scoring.replace_flags(self.score_payments(), self.store, self.run_time)

    def build_warehouse(self, stats_from: DataFrame | None = None) -> DataFrame:
        """Rebuild the unscored warehouse and return the profiles of vendors with payments."""
        build_warehouse(
            read_ledger(self.spark, self.data_dir),
            self.store,
            self.run_time.date(),
            stats_from=stats_from,
        )
        return self._warehouse_profiles()

    @scratch_scope()
    def score_vendors(self) -> Snapshot:
        """Build the warehouse and populate its flags and scores, running the two models' jobs concurrently."""
        features = self.payment_features(RECORDED_COLUMNS)
        actions = [
            lambda: self.risk_model(
                self.build_warehouse(extract_recorded_payments(features))
            ),
            lambda: self.score_payments(
                features.drop(*set(RECORDED_COLUMNS).difference(FLAG_DISPLAY_COLUMNS))
            ),
        ]
        risk_model, scored_payments = run_concurrently(self.spark, actions)
        scoring.replace_flags(scored_payments, self.store, self.run_time)
        return scoring.score_vendors(
            self._warehouse_profiles(), risk_model, self.store, self.run_time
        )

    def explain_vendors(self) -> DataFrame:
        """Build the warehouse, score its vendors using only the risk model and return the explanations."""
        profiles = self.build_warehouse()
        self.risk_model(profiles)
        return scoring.score_and_explain(
            profiles, self.registry, self.store, self.run_time
        )

    @scratch_scope()
    def score_everything(self) -> PublishedRun:
        """Run ``score_vendors``, then generate explanations for the high-risk vendors."""
        self.score_vendors()
        version = self.registry.production_version(RISK_SCORER)
        model = self.registry.load(RISK_SCORER, version)
        explanations = scoring.explain_high_risk(
            self._warehouse_profiles(), model, self.store
        )
        scoring.log_attributions(explanations, self.registry, version)
        return PublishedRun(self.store.latest())

    def _warehouse_profiles(self) -> DataFrame:
        return build_vendor_profiles(
            self.store.read(STATS),
            read_table(self.spark, self.data_dir, "vendor_master"),
        )
