"""Model registry for the anomaly detector and risk scorer: versioning, promotion to production and run logging."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.models.isolation_forest import IsolationForestModel
from remitwatch.models.risk_forest import VendorRiskModel
from remitwatch.session import create_local_df
from remitwatch.sources.files import generate_unique_name
from remitwatch.sources.store import TableStore

ANOMALY_DETECTOR = "anomaly_detector"
RISK_SCORER = "vendor_risk_scorer"

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = "model_name string, version int, run_type string, params map<string,string>, metrics map<string,double>"


@dataclass(frozen=True)
class TrainingRun:
    """A model saved at a path from ``ModelRegistry.new_location``, with the params, metrics and reports to log."""

    location: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


class ModelRegistry:
    """A directory with one table store per model name, so that different models can be trained concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _store(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{name}")

    def new_location(self, name: str) -> str:
        """Return a unique path for saving a model. The registry ignores it until the model is registered."""
        return f"{self.root}/{name}/versions/{generate_unique_name('model')}"

    def register(self, name: str, run: TrainingRun) -> int:
        """Atomically register a run's model as the next version, log the run and promote it. Return the version.

        A model trained on zero rows never replaces an existing production model.
        """
        store = self._store(name)
        metadata = store.latest().notes
        version_paths = [
            *metadata.get("versions", []),
            run.location.removeprefix(f"{store.root}/"),
        ]
        version = len(version_paths)
        production_version = (
            metadata.get("production", version)
            if run.metrics.get("n_samples") == 0
            else version
        )
        store.publish(
            replace={
                f"{report_name}_v{version}": report_df
                for report_name, report_df in run.reports.items()
            },
            append={
                RUN_LOG: self._log_entry(
                    name, version, "training", run.params, run.metrics
                )
            },
            notes={"versions": version_paths, "production": production_version},
        )
        return version

    def promote(self, name: str, version: int) -> None:
        """Promote any registered version to production, for example to roll back."""
        self.location(name, version)
        self._store(name).publish(notes={"production": version})

    def log_run(
        self, name: str, version: int, run_type: str, metrics: Mapping[str, float]
    ) -> None:
        self._store(name).publish(
            append={RUN_LOG: self._log_entry(name, version, run_type, {}, metrics)}
        )

    def _log_entry(
        self, name: str, version: int, run_type: str, params: Mapping, metrics: Mapping
    ) -> DataFrame:
        params = {key: str(value) for key, value in params.items()}
        metrics = {
            key: float(value) for key, value in metrics.items() if value is not None
        }
        return create_local_df(
            self.spark, [(name, version, run_type, params, metrics)], RUN_LOG_SCHEMA
        )

    def run_log(self, name: str) -> DataFrame:
        return self._store(name).read(RUN_LOG)

    def training_metrics(
        self, name: str, version: int, metric_types: Mapping[str, str]
    ) -> DataFrame:
        """Return a version's training metrics as one row, selected and cast according to ``metric_types``."""
        run_df = self.run_log(name).filter(
            (F.col("version") == version) & (F.col("run_type") == "training")
        )
        metric_cols = (
            F.col("metrics")[metric].cast(dtype).alias(metric)
            for metric, dtype in metric_types.items()
        )
        return run_df.select("model_name", "version", *metric_cols)

    def report(
        self, name: str, report_name: str, version: int | None = None
    ) -> DataFrame:
        """Read a report table saved with a model version, defaulting to the production version."""
        return self._store(name).read(
            f"{report_name}_v{version or self.production_version(name)}"
        )

    def __contains__(self, name: str) -> bool:
        return "production" in self._store(name).latest().notes

    def production_version(self, name: str) -> int:
        if name not in self:
            raise LookupError(f"No {name} has been trained in {self.root}")
        return self._store(name).latest().notes["production"]

    def version_count(self, name: str) -> int:
        return len(self._store(name).latest().notes.get("versions", []))

    def location(self, name: str, version: int | None = None) -> str:
        store = self._store(name)
        version = self.production_version(name) if version is None else version
        version_paths = store.latest().notes.get("versions", [])
        if not 1 <= version <= len(version_paths):
            raise LookupError(f"There is no version {version} of {name} in {self.root}")
        return f"{store.root}/{version_paths[version - 1]}"

    def load(
        self, name: str, version: int | None = None
    ) -> IsolationForestModel | VendorRiskModel:
        """Load a model version, defaulting to the production version."""
        model_path = self.location(name, version)
        if name == ANOMALY_DETECTOR:
            return IsolationForestModel.read().session(self.spark).load(model_path)
        return VendorRiskModel.load(self.spark, model_path)
