"""Mixing sources to target weights by repeating and thinning their documents, in built-in functions.

The table of sources stays distributed, so there may be as many of them as there are web hosts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.randomness import lot, bernoulli_trial
from remitwatch.llm.columns import pack_rows, unpack_rows
from remitwatch.operators.joins import balanced_lookup
from remitwatch.operators.ordering import add_global_row_number
from remitwatch.sources.scratch import materialize

MAX_REPEATS = 3.0
SEED = 42

# Either a weight for each source by name, where a source that is not named gets none, or weights that are dealt out
# again and again to the sources in order of their names, null last.
SourceWeights = Mapping[str | None, float] | Sequence[float]


def compute_source_rates(
    documents: DataFrame,
    size: Column,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    source_column: str = "source",
) -> DataFrame:
    """For each ``source``: its ``source_size``, the ``target`` that the mix should take of it, and their ``rate``.

    The sources share ``budget_share`` of the corpus's size by weight. A target stops at ``max_repeats`` times its
    source's size and the excess is shared anew, until none is above; what no source can take is left. A null size
    counts as 0, and a source of size 0 has the rate 0.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("It takes at least one weight, and none may be negative")
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(size).alias("source_size")
    )
    sources = _with_weights(materialize(sizes.fillna(0, "source_size")), weights)
    ceiling = F.col("source_size") * float(max_repeats)
    target = F.least(
        F.col("weight") * _solve_size_per_weight(sources, ceiling, budget_share),
        ceiling,
    )
    rate = F.when(
        F.col("source_size") > 0,
        F.least(target / F.col("source_size"), F.lit(max_repeats)),
    ).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_weights(sizes: DataFrame, weights: SourceWeights) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        named = nested_literal(
            {name: weight for name, weight in weights.items() if name is not None},
            "map<string,double>",
        )
        weight = F.when(source.isNull(), weights.get(None, 0.0)).otherwise(
            F.coalesce(named[source], F.lit(0.0))
        )
        return sizes.withColumn("weight", weight)
    numbered = add_global_row_number(sizes, [source.asc_nulls_last()], "number")
    return numbered.withColumn(
        "weight",
        nested_literal(list(weights), "array<double>")[
            (F.col("number") - 1) % len(weights)
        ],
    )


def _solve_size_per_weight(
    sources: DataFrame, ceiling: Column, budget_share: float
) -> float:
    """What a unit of weight gets. Each pass fixes the sources that have reached their ceiling and shares the rest."""
    level, still_open = 0.0, None
    while True:
        is_open = F.col("weight") * level < ceiling
        left, open_weight, open_sources = sources.agg(
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_open, 0.0).otherwise(ceiling)),
            F.sum(F.when(is_open, F.col("weight"))),
            F.count_if(is_open),
        ).first()
        if not open_weight or open_sources == still_open:
            return level
        level = max(level, left / open_weight)
        still_open = open_sources


def mix_sources(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = SEED,
    keep_unused: bool = False,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, and once more with the probability of the rate's fraction.

    Copies are numbered from 1 in ``copy`` and carry their source's ``source_size``, ``target`` and ``rate``. With
    ``keep_unused``, a row that the mix leaves out appears once, with a null ``copy``.

    The draw is a hash of the seed and the id, so reruns and retried tasks agree, and rows that repeat an id are treated
    alike. A row without an id draws by its contents. Null is a source like any other; no rows give no rows.
    Empty and very long texts are copied like any other, and other columns pass through whatever their names.
    """
    contents = F.when(F.col(id_column).isNull(), F.struct("*").cast("string"))
    rows = pack_rows(
        documents,
        source=F.col(source_column),
        lot=lot(seed, "mix", id_column, contents),
    )
    rated = balanced_lookup(rows, rates, ["source"], "lot", match_nulls=True)
    whole = F.floor("rate")
    copies = (
        whole + bernoulli_trial(F.col("rate") - whole, F.col("lot")).cast("int")
    ).cast("int")
    emit = F.explode_outer if keep_unused else F.explode
    emitted = rated.withColumn(
        "copy", emit(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )
    return unpack_rows(emitted, "source_size", "target", "rate", "copy")
