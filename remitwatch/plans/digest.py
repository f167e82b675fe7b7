"""Generates the daily digest narrative and maintains its append-only log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.dates import timestamp_ntz_literal
from remitwatch.functions.numbers import coalesce_zero
from remitwatch.models.text import TextModel, generate_text
from remitwatch.operators.briefs import Portfolio, build_digest_prompt
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.plans.names import DIGEST_LOG
from remitwatch.session import get_shuffle_partitions
from remitwatch.sources.scratch import materialize, scratch_scope
from remitwatch.sources.store import Snapshot, TableStore


@scratch_scope()
def compose_digest(
    portfolio: Portfolio, model: TextModel
) -> dict[str, str | None] | None:
    """Return the daily narrative with its model version and provider, or ``None`` if no vendor is high risk.

    The single short prompt is sent from the driver because Spark might run a task twice. The portfolio should be
    built on materialized tables: it is scanned once for its counts and once for its high-risk vendor descriptions.
    """
    prompt_row = build_digest_prompt(portfolio).first()
    if prompt_row is None:
        return None
    return {
        "narrative": model.reply(prompt_row["prompt"]),
        "model_version": model.model_version,
        "provider": model.provider,
    }


def build_digest_log_rows(
    snapshot: Snapshot, seed_log: DataFrame, digest: dict | None, run_time: datetime
) -> DataFrame:
    """Build the log rows to append: the digest under the next id, preceded by ``seed_log`` if no log exists yet."""
    digest_log = snapshot.read(DIGEST_LOG) if DIGEST_LOG in snapshot else seed_log
    seed_rows = digest_log.limit(0) if DIGEST_LOG in snapshot else seed_log
    if digest is None:
        return seed_rows
    new_entry = digest_log.agg(
        (coalesce_zero(F.max("id")) + 1).alias("id")
    ).withColumns(
        {
            **{name: F.lit(value).cast("string") for name, value in digest.items()},
            "run_date": F.lit(run_time.date()),
            "created_at": timestamp_ntz_literal(run_time),
        }
    )
    return seed_rows.unionByName(new_entry)


def generate_scoped_digests(
    portfolios: Portfolio, model: TextModel, snapshot: Snapshot, run_time: datetime
) -> DataFrame:
    """Build one log row, including the scope columns, for each scoped portfolio that has a high-risk vendor.

    The model is called lazily on the executors, when the rows are written.
    """
    scope = list(portfolios.scope)
    last_id = (
        snapshot.read(DIGEST_LOG).agg(coalesce_zero(F.max("id"))).first()[0]
        if DIGEST_LOG in snapshot
        else 0
    )
    prompts = add_global_row_number(
        materialize(build_digest_prompt(portfolios).select(*scope, "prompt")),
        scope,
        "number",
    )
    repartitioned = prompts.repartition(
        get_shuffle_partitions(prompts.sparkSession), "number"
    )
    return generate_text(repartitioned, "prompt", model).select(
        (F.col("number") + last_id).alias("id"),
        F.col("reply").alias("narrative"),
        F.lit(run_time.date()).alias("run_date"),
        "model_version",
        "provider",
        timestamp_ntz_literal(run_time).alias("created_at"),
        *scope,
    )


def append_digest(
    portfolio: Portfolio,
    model: TextModel,
    seed_log: DataFrame,
    store: TableStore,
    run_time: datetime,
) -> Snapshot:
    """Append the daily narrative to the store's digest log, initializing the log from ``seed_log`` if needed."""
    digest = compose_digest(portfolio, model)
    return store.publish(
        append={
            DIGEST_LOG: build_digest_log_rows(
                store.latest(), seed_log, digest, run_time
            )
        }
    )


def get_digest_history(digest_log: DataFrame) -> DataFrame:
    """Return all digests ranked newest first, with the latest marked ``is_latest``."""
    return add_global_row_number(
        digest_log, [F.desc("created_at"), F.desc("id")], "position"
    ).select(
        "id",
        "position",
        (F.col("position") == 1).alias("is_latest"),
        "run_date",
        F.upper("provider").alias("provider"),
        "model_version",
        "narrative",
    )
