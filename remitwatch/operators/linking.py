"""Entity resolution: link vendor records that belong to the same payee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.numbers import money_sum, coalesce_zero
from remitwatch.operators.feed import vendor_totals
from remitwatch.operators.joins import balanced_lookup, lookup_join
from remitwatch.sources.scratch import iterate_until

LINKING_COLUMNS = ("vendor_name", "contact_email")


def build_vendor_edges(vendors: DataFrame) -> DataFrame:
    """Build edges from each vendor to the smallest vendor ID with the same normalized name or email address.

    A star graph gives the same connectivity as all pairwise edges, with only one edge per record.
    """
    match_keys = vendors.select(
        "vendor_id",
        F.posexplode(
            F.array(*(F.lower(F.trim(name)) for name in LINKING_COLUMNS))
        ).alias("kind", "value"),
    ).filter(F.col("value") != "")
    shared_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("vendor_id").alias("smaller"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(match_keys, shared_keys, ["kind", "value"], "inner").select(
        F.col("vendor_id").alias("larger"), "smaller"
    )
    return edges.filter(F.col("larger") != F.col("smaller"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``larger`` to ``smaller`` edges until each points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and each iteration roughly halves path lengths.
    """
    return iterate_until(edges, _run_star_iteration, until=_has_converged)


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run large-star, then small-star. Both joins handle skew, as a large component's root collects most of its edges."""
    return _small_star(_large_star(edges), stored=edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("larger").agg(F.min("smaller")).toDF("smaller", "smallest")
    )
    new_target = F.coalesce("smallest", "smaller").alias("smaller")
    return balanced_lookup(edges, min_neighbours, ["smaller"], "larger").select(
        "larger", new_target
    )


def _small_star(edges: DataFrame, stored: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("larger").agg(F.min("smaller").alias("smallest"))
    new_source = F.when(
        F.col("smaller") == F.col("smallest"), F.col("larger")
    ).otherwise(F.col("smaller"))
    new_edges = balanced_lookup(
        edges, min_neighbours, ["larger"], "smaller", keys_from=stored
    ).select(new_source, "smallest")
    return new_edges.toDF("larger", "smaller").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("smaller", "larger")).alias("points_away", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_away").alias("outgoing"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("degree") > 1)).isEmpty()


def find_linked_vendor_groups(vendors: DataFrame, payments: DataFrame) -> DataFrame:
    """Assign each vendor to its group of linked records, with the group's size, payment count and total amount."""
    roots = connected_components(build_vendor_edges(vendors)).toDF("vendor_id", "root")
    members = vendors.join(roots, "vendor_id", "left").select(
        "vendor_id", F.coalesce("root", "vendor_id").alias("group_id")
    )
    group_totals = (
        members.join(vendor_totals(payments), "vendor_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_size"),
            coalesce_zero(F.sum("payment_count")).alias("group_payment_count"),
            money_sum("amount_total").alias("group_amount_total"),
        )
    )
    return lookup_join(members, group_totals, ["group_id"])
