"""Iterative algorithms for dependency graphs of any depth, including graphs with cycles.

Each algorithm propagates values from dependencies to their dependents. Only new values are
propagated, values are aggregated before the shuffle, and every iteration ends with a checkpoint.
On deep graphs, later iterations switch to pointer doubling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    xxhash64,
)

from pairgate.operators.balance import TableSize, hot_keys, measure, salted_join
from pairgate.operators.lookup import semi_join
from pairgate.operators.ordered import with_row_number
from pairgate.sources.storage import materialize, short_lived

# Pointer doubling starts after this many iterations and stops at the rows-per-edge limit.
SINGLE_STEPS = 16
MAX_JUMPS_PER_EDGE = 32

# Targets are processed in batches sized so that no batch can produce more rows than this.
MAX_LABEL_ROWS = 2_000_000_000

_WORD_BITS = 64


class DependencyGraph:
    """A graph with edges from ``dependent`` to ``dependency``. Node tables use column ``node``."""

    def __init__(self, edges: DataFrame) -> None:
        distinct_edges = edges.selectExpr("dependent", "dependency AS node").distinct()
        self._steps = _JumpTable(materialize(distinct_edges), length=1)

    def nearest(self, targets: DataFrame) -> DataFrame:
        """Find each node's nearest target, if any, and its ``hops``. Ties go to the smallest id."""
        state = targets.selectExpr("node", "0 AS hops", "node AS target")
        for jumps, min_depth in self._passes():
            state = materialize(state)
            frontier = state.filter(f"hops >= {min_depth}")
            size = measure(frontier)
            if size.rows == 0:
                return state.filter("hops > 0")
            messages = frontier.withColumn("hops", col("hops") + jumps.length)
            state = (
                state.unionByName(jumps.hand_up(messages, size))
                .groupBy("node")
                .agg(F.min(struct("hops", "target")).alias("best"))
                .select("node", "best.*")
            )

    def dependent_counts(self, targets: DataFrame) -> DataFrame:
        """Count ``direct_dependents`` and ``all_dependents`` for each target that has dependents.

        Targets with the same direct dependents share a label, and each node stores its reachable
        labels in a bitset, 64 bits per row. Labels are ordered by a direct dependent, so labels
        reached together tend to share a row. They are processed in bounded batches, and each batch
        is aggregated to counts before the next one starts.
        """
        fingerprint = (bit_xor(xxhash64(lit(seed), "dependent")) for seed in (1, 2))
        direct_counts = materialize(
            self._steps.ending_in(targets)
            .groupBy("node")
            .agg(
                F.count("*").alias("direct_dependents"),
                concat_ws(" ", F.min("dependent"), *fingerprint).alias("kind"),
            )
        )
        representatives = direct_counts.groupBy("kind").agg(F.min("node").alias("node"))
        labelled_targets = materialize(
            with_row_number(representatives, ["kind"], "label")
        )
        batch_size = _WORD_BITS * max(MAX_LABEL_ROWS // max(self._steps.rows, 1), 1)
        batch_counts = [
            self._count_reaching(
                labelled_targets.filter(
                    col("label").between(start, start + batch_size - 1)
                )
            )
            for start in range(0, labelled_targets.count() + 1, batch_size)
        ]
        transitive_counts = labelled_targets.drop("node").join(
            reduce(DataFrame.union, batch_counts), "label"
        )
        return salted_join(direct_counts, transitive_counts, "kind").select(
            "node", "direct_dependents", "all_dependents"
        )

    def waves(self, nodes: DataFrame) -> DataFrame:
        """Compute each node's ``dependencies`` count and ``wave`` (longest outgoing path length).

        The set of nodes with a path of n edges shrinks as n grows. At convergence it contains
        exactly the nodes that reach a cycle, whose wave is null.
        """
        out_degrees = self._steps.pairs.groupBy(col("dependent").alias("node")).count()
        state = nodes.join(out_degrees, "node", "left").selectExpr(
            "node",
            "coalesce(count, 0) AS dependencies",
            "IF(count IS NULL, 0, 1) AS wave",
        )
        first_depth_by_size = {}
        for jumps, min_depth in self._passes():
            state = materialize(state)
            frontier = state.filter(f"wave > {min_depth}").select("node", "wave")
            size = measure(frontier)
            if (
                size.rows == 0
                or first_depth_by_size.setdefault(size.rows, min_depth) < min_depth
            ):
                return state.withColumn(
                    "wave", expr(f"IF(wave > {min_depth}, NULL, wave)")
                )
            messages = frontier.withColumn("wave", col("wave") + jumps.length)
            state = (
                state.unionByName(
                    jumps.hand_up(messages, size), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.max("dependencies").alias("dependencies"),
                    F.max("wave").alias("wave"),
                )
            )

    def _count_reaching(self, labelled_targets: DataFrame) -> DataFrame:
        """Count the nodes that reach each label, discarding intermediate results afterwards."""
        with short_lived(labelled_targets.sparkSession) as persist_result:
            return persist_result(
                self._reached_labels(labelled_targets)
                .groupBy("word", "bits")
                .count()
                .selectExpr("*", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit")
                .filter("bit_get(bits, bit) = 1")
                .groupBy(expr(f"word * {_WORD_BITS} + bit AS label"))
                .agg(F.sum("count").alias("all_dependents"))
            )

    def _reached_labels(self, labelled_targets: DataFrame) -> DataFrame:
        """Return each node's reachable labels as ``word`` and ``bits`` rows, each bit set once.

        Each iteration writes only newly set bits and reads existing bits only for the nodes it
        visits.
        """
        frontier = labelled_targets.selectExpr(
            "node",
            f"label div {_WORD_BITS} AS word",
            f"shiftleft(1L, CAST(label % {_WORD_BITS} AS INT)) AS bits",
        )
        visited, stride = frontier.limit(0), 1
        for jumps, _ in self._passes():
            if jumps.length != stride:
                # Nothing has been propagated along the longer jumps yet, so resend all known bits.
                frontier, stride = visited, jumps.length
            size = measure(frontier)
            if size.rows == 0:
                return visited
            messages = jumps.hand_up(frontier, size).groupBy("node", "word")
            messages = materialize(messages.agg(bit_or("bits").alias("offer")))
            frontier = materialize(
                messages.unionByName(semi_join(visited, messages.select("node")), True)
                .groupBy("node", "word")
                .agg(expr("bit_or(offer) & ~bit_or(coalesce(bits, 0)) AS bits"))
                .filter("bits != 0")
            )
            visited = visited.union(frontier)

    def _passes(self) -> Iterator[tuple[_JumpTable, int]]:
        """Yield each iteration's jump table and the minimum path length it extends, indefinitely.

        Before an iteration, all paths shorter than that length plus one jump have been covered.
        """
        jumps, depth_bound = self._steps, 1
        for iteration in count():
            if iteration >= SINGLE_STEPS and iteration % 2 == 0:
                if jumps.doubled_rows <= MAX_JUMPS_PER_EDGE * self._steps.rows:
                    jumps = jumps.doubled()
            yield jumps, depth_bound - jumps.length
            depth_bound += jumps.length


@dataclass(frozen=True)
class _JumpTable:
    """Distinct (``dependent``, ``node``) pairs connected by a path of ``length`` edges."""

    pairs: DataFrame
    length: int

    def ending_in(self, node_values: DataFrame) -> DataFrame:
        """Join the pairs to ``node_values`` on the destination node, salting hot keys for skew."""
        return salted_join(self.pairs, node_values, "node", hot=self._popular)

    def hand_up(self, node_values: DataFrame, size: TableSize) -> DataFrame:
        """Propagate node values to dependents. Small inputs are broadcast to avoid a shuffle."""
        if size.fits_broadcast:
            propagated = self.pairs.join(broadcast(node_values), "node")
        else:
            propagated = self.ending_in(node_values)
        return propagated.drop("node").withColumnRenamed("dependent", "node")

    def doubled(self) -> _JumpTable:
        next_jumps = self.pairs.selectExpr("dependent AS node", "node AS below")
        pairs = (
            self.ending_in(next_jumps)
            .selectExpr("dependent", "below AS node")
            .distinct()
        )
        return _JumpTable(materialize(pairs), 2 * self.length)

    @cached_property
    def rows(self) -> int:
        return self.pairs.count()

    @cached_property
    def doubled_rows(self) -> int:
        """The row count of the doubling self-join, computed from node degrees alone."""
        endpoints = self.pairs.selectExpr(
            "stack(2, dependent, true, node, false) AS (node, leaves)"
        )
        path_counts = endpoints.groupBy("node").agg(
            expr("count_if(leaves) * count_if(NOT leaves) AS n")
        )
        return path_counts.agg(F.sum("n")).first()[0] or 0

    @cached_property
    def _popular(self) -> dict[int, int]:
        return hot_keys(self.pairs, "node")
