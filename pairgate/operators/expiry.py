"""First-pair join with a state TTL, which lets a key join again after its state expires.

A pending record leaves the same state whether it expires or is replaced. Any two consecutive
records from opposite sides that arrive within the TTL are therefore a candidate pair. They join
unless the first arrived before the state of an earlier join expired. A key's joins form a chain
through these candidates, which pointer doubling traverses in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from pairgate.operators.balance import salted_join
from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.ordered import as_of_join, latest, with_running_aggregates
from pairgate.sources.storage import materialize


def expiring_pairs(records: DataFrame, ttl_s: int) -> DataFrame:
    """Return one row per join. State expires ``ttl_s`` after the arrival that last updated it."""
    ttl_us = ttl_s * 1_000_000
    candidates = materialize(_find_candidates(records, ttl_us))
    chain_heads = candidates.groupBy("sync_key").agg(
        F.min(struct(*ARRIVAL_COLUMNS))["record_id"].alias("record_id")
    )
    chains = _traverse_chains(
        chain_heads.select("record_id"), _find_successors(candidates, ttl_us)
    )
    return chains.join(candidates, "record_id").selectExpr(
        "sync_key", "join_no", "first_record_id", "record_id AS second_record_id"
    )


def _find_candidates(records: DataFrame, ttl_us: int) -> DataFrame:
    """Find the records that would complete a pair if no earlier join blocked their key."""
    with_previous = with_running_aggregates(
        records.select("sync_key", "topic", *ARRIVAL_COLUMNS),
        ["sync_key"],
        ARRIVAL_COLUMNS,
        previous=latest(struct("topic", *ARRIVAL_COLUMNS)),
    )
    return with_previous.filter(
        f"topic != previous.topic AND received_us - previous.received_us <= {ttl_us}"
    ).selectExpr(
        "sync_key",
        *ARRIVAL_COLUMNS,
        "previous.record_id AS first_record_id",
        "previous.received_us AS opened_us",
    )


def _find_successors(candidates: DataFrame, ttl_us: int) -> DataFrame:
    """For each candidate, find the first candidate that starts after its join state expires."""
    start_times = candidates.groupBy(
        "sync_key", expr("-opened_us AS latest_first")
    ).agg(F.min(struct(*ARRIVAL_COLUMNS))["record_id"].alias("next_id"))
    expiry_times = candidates.selectExpr(
        "sync_key", "record_id", f"-(received_us + {ttl_us} + 1) AS latest_first"
    )
    successors = as_of_join(
        expiry_times, start_times, ["sync_key"], ["latest_first"], "next_id"
    )
    return successors.filter("next_id IS NOT NULL").select("record_id", "next_id")


def _traverse_chains(chain_heads: DataFrame, jumps: DataFrame) -> DataFrame:
    """Number the joins reachable from ``chain_heads``, doubling the stride on each iteration."""
    visited = chain_heads.withColumn("join_no", lit(1))
    jumps = materialize(jumps)
    stride = 1
    while not jumps.isEmpty():
        next_joins = visited.join(jumps, "record_id").selectExpr(
            "next_id AS record_id", f"join_no + {stride} AS join_no"
        )
        visited = materialize(visited.unionByName(next_joins))
        next_jumps = jumps.selectExpr("record_id AS via", "next_id")
        doubled_jumps = salted_join(
            jumps.withColumnRenamed("next_id", "via"), next_jumps, "via"
        )
        jumps = materialize(doubled_jumps.select("record_id", "next_id"))
        stride *= 2
    return visited
