"""Skew and parallelism helpers: salted joins, size-checked broadcasts and input repartitioning."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pairgate.sources.storage import estimate_input_bytes

BROADCAST_BYTES = 32 << 20

# Skew detection is skipped for inputs whose stored size is at most this many bytes.
ONE_TASK_BYTES = 4 << 20

# A key is hot at about 8,000 rows or more, and gets one salt per 4,000 rows.
ROWS_PER_SAMPLE = 500
SAMPLES_PER_SALT = 8
MAX_SALTS = 4_096
MAX_HOT_KEYS = 2_000

# Target output rows per salt for keys with many rows on both sides of a join.
PAIRS_PER_SALT = 100_000


def ensure_parallelism(records: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer than half as many partitions as cores.

    Parsing costs far more than reading, so a small or well-compressed input would leave most cores
    idle. A large input already has enough partitions and is returned unchanged.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if 2 * records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "record_id")


class TableSize(NamedTuple):
    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES


def measure(df: DataFrame) -> TableSize:
    """Return the row count and estimated size in bytes of a DataFrame without nested columns."""
    row_size_expr = " + ".join(
        (
            f"16L + coalesce(octet_length(`{name}`), 0)"
            if dtype in ("string", "binary")
            else "16L"
        )
        for name, dtype in df.dtypes
    )
    return TableSize(
        *df.selectExpr("count(*)", f"coalesce(sum({row_size_expr}), 0)").collect()[0]
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, otherwise a sort-merge join."""
    return broadcast(df) if measure(df).fits_broadcast else df.hint("merge")


def may_be_skewed(rows: DataFrame) -> bool:
    """Return whether the input could be too large for one task, justifying a sampling job."""
    return estimate_input_bytes(rows) > ONE_TASK_BYTES


def hot_keys(facts: DataFrame, on: str) -> dict[int, int]:
    """Detect hot keys by sampling and return a mapping from key hash to number of salts.

    An unlisted key has few rows, or less than ``1 / MAX_HOT_KEYS`` of all rows, and is joined
    without salting.
    """
    if not may_be_skewed(facts):
        return {}
    frequent_keys = (
        facts.sample(1 / ROWS_PER_SAMPLE, seed=0)
        .groupBy(xxhash64(on))
        .count()
        .filter(col("count") >= 2 * SAMPLES_PER_SALT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        key: min(count // SAMPLES_PER_SALT, MAX_SALTS)
        for key, count in frequent_keys.collect()
    }


def find_high_fanout_keys(left: DataFrame, right: DataFrame, on: str) -> dict[int, int]:
    """Return salt counts like ``hot_keys``, but based on each key's number of join output rows."""
    left_counts, right_counts = (side.groupBy(on).count() for side in (left, right))
    num_salts = ceil(
        left_counts["count"].cast("double") * right_counts["count"] / PAIRS_PER_SALT
    ).alias("salts")
    fanout_keys = (
        left_counts.join(right_counts, on)
        .select(xxhash64(on), num_salts)
        .filter("salts > 1")
    )
    return {
        key: min(n, MAX_SALTS)
        for key, n in fanout_keys.orderBy(desc("salts")).take(MAX_HOT_KEYS)
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, salting hot keys to handle skew.

    A hot key's fact rows are distributed over several salts and its lookup rows are replicated once
    per salt; all other rows are shuffled once, as in a plain join. ``how`` must be an inner join or
    any kind of left join, and the join key ``on`` must have the same type on both sides. ``facts``
    is read twice unless its ``hot_keys`` result is passed as ``hot``. The salt is derived from a
    hash of the ``dealt_by`` columns, or of all columns by default.
    """
    hot = hot_keys(facts, on) if hot is None else hot
    if not hot:
        return facts.join(lookup.hint("merge"), on, how)

    hashes = ", ".join(f"{key}L" for key in hot)
    counts = ", ".join(map(str, hot.values()))
    salt_count_expr = (
        f"map_from_arrays(array({hashes}), array({counts}))[xxhash64(`{on}`)]"
    )
    num_salts = expr(f"IF(xxhash64(`{on}`) IN ({hashes}), {salt_count_expr}, 1)")
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(*(dealt_by or facts.columns)), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [on, "_salt"], how).drop(
        "_salt"
    )
