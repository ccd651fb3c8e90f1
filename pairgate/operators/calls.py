"""Extract edges from release call graphs and determine which declared dependencies are called.

Each graph is a row with ``sync_key``, ``edges``, ``nodes`` and ``own_count``, the number of leading
nodes that belong to the release itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    size,
    struct,
)

from pairgate.operators.balance import salted_join
from pairgate.sources.storage import materialize


def call_edges(graphs: DataFrame) -> DataFrame:
    """Return each graph's distinct edges with their ``calls`` count and ``callee_kind``."""
    graphs = graphs.filter("array_size(edges) > 0")
    edges = (
        graphs.selectExpr("sync_key", "explode(edges) AS edge")
        .filter("array_size(edge) = 2")
        .selectExpr("sync_key", "get(edge, 0) AS caller", "get(edge, 1) AS callee")
        .dropna()
        .groupBy("sync_key", "caller", "callee")
        .agg(count("*").alias("calls"))
    )
    nodes = (
        graphs.selectExpr(
            "sync_key", "own_count", "posexplode(nodes) AS (place, callee)"
        )
        .groupBy("sync_key", "callee")
        .agg(expr("bool_or((place < own_count) IS TRUE) AS is_own"))
    )
    return edges.join(nodes, ["sync_key", "callee"], "left").selectExpr(
        *edges.columns,
        "decode(is_own, true, 'internal', false, 'external', 'dangling') AS callee_kind",
    )


def call_usage(graphs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Count external calls per dependency, given distinct (``sync_key``, ``target_key``) rows.

    A node with a single owner resolves directly to that owner. A node with several owners is
    resolved through the caller's dependencies to avoid a many-to-many join of owners and callers.
    """
    internal_nodes = array_compact(
        expr("filter(nodes, (node, place) -> place < own_count)")
    )
    owners = graphs.filter(size(internal_nodes) > 0).select(
        "sync_key", lit(True).alias("owns")
    )
    node_owners = graphs.select(
        "sync_key", explode(array_distinct(internal_nodes))
    ).toDF("target_key", "callee")
    sole_owner = expr("IF(count(*) = 1, min(target_key), NULL) AS target_key")

    external_edges = materialize(call_edges(graphs).filter("callee_kind = 'external'"))
    edges_with_owner = materialize(
        salted_join(
            external_edges, node_owners.groupBy("callee").agg(sole_owner), "callee"
        )
    )
    ambiguous_edges = edges_with_owner.filter("target_key IS NULL").drop("target_key")
    candidates = salted_join(ambiguous_edges, dependencies, "sync_key")
    candidates = materialize(
        candidates.withColumn("node", struct("target_key", "callee"))
    )
    resolved_edges = salted_join(
        candidates, node_owners.selectExpr("struct(*) AS node"), "node", "left_semi"
    )
    call_counts = (
        edges_with_owner.filter("target_key IS NOT NULL")
        .unionByName(resolved_edges.drop("node"))
        .groupBy("sync_key", "target_key")
        .agg(F.sum("calls").alias("calls"), count_distinct("caller").alias("callers"))
    )
    return (
        salted_join(
            dependencies, owners.toDF("target_key", "target_owns"), "target_key", "left"
        )
        .join(owners, "sync_key", "left")
        .join(call_counts, ["sync_key", "target_key"], "left")
        .fillna(0, ["calls", "callers"])
        .selectExpr(
            *("sync_key", "target_key", "calls", "callers"),
            "CASE WHEN calls > 0 THEN 'called' WHEN owns AND target_owns THEN 'unused' "
            "ELSE 'unknown' END AS verdict",
        )
    )
