"""Serve dashboard pages, briefs and chats from one published run, without raw table reads, training or writes."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from remitwatch.models.registry import ANOMALY_DETECTOR, RISK_SCORER, ModelRegistry
from remitwatch.operators import panels
from remitwatch.operators.briefs import Portfolio, build_model_portfolio
from remitwatch.operators.joins import union_all
from remitwatch.plans.digest import get_digest_history
from remitwatch.plans.names import DIGEST_LOG, FLAGS, STATS, SUMMARY
from remitwatch.session import run_concurrently
from remitwatch.sources.store import Snapshot, TableStore


class PublishedRun(NamedTuple):
    """The scored tables of a single snapshot. Reads are isolated from any runs published later."""

    release: Snapshot

    @classmethod
    def open(cls, spark: SparkSession, published_dir: str) -> PublishedRun:
        """Open the latest run in ``published_dir``, such as the daily job's ``published`` directory."""
        snapshot = TableStore(spark, published_dir).latest()
        if SUMMARY not in snapshot:
            raise LookupError(f"No run has been published in {published_dir}")
        return cls(snapshot)

    @property
    def summary(self) -> DataFrame:
        return self.release.read(SUMMARY)

    @property
    def flags(self) -> DataFrame:
        return self.release.read(FLAGS)

    @property
    def portfolio(self) -> Portfolio:
        return build_model_portfolio(self.summary, self.release.read(STATS), self.flags)

    def pages(self, registry: ModelRegistry) -> DataFrame:
        """Return all items on the risk, anomaly and digest pages, plus each model's version count."""
        spark = self.release.store.spark
        version_counts = {
            name: registry.version_count(name)
            for name in (ANOMALY_DETECTOR, RISK_SCORER)
        }
        builders = [
            lambda: panels.build_headline_panel(self.summary, self.flags),
            lambda: panels.build_vendor_panel(self.summary),
            lambda: panels.build_flag_panel(self.flags, self.summary),
            lambda: panels.build_daily_flag_panel(self.flags),
            lambda: panels.build_digest_panel(
                get_digest_history(self.release.read(DIGEST_LOG))
            ),
            lambda: panels.build_metrics_panel(spark, "models", version_counts),
        ]
        return union_all(run_concurrently(spark, builders))
