"""Look up a set of keys in a much larger table without shuffling that table."""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, percentile_approx

from pairgate.operators.balance import measure
from pairgate.operators.sketches import BYTES_PER_KEY, KeyBloomFilter
from pairgate.sources.storage import materialize

# Maximum size of a broadcast Bloom filter, enough for about 90 million keys.
FILTER_BYTES = 256 << 20

# Minimum ratio of table rows to lookup keys at which a Bloom filter is worth building.
ROWS_PER_KEY = 4

# A hash index entry is one integer: the high half of an id's hash, with its bucket in the low half.
MAX_BUCKETS = 1 << 16
ENTRIES_PER_BLOCK = 64
BYTES_PER_ENTRY = 5


def semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a stored table on the single column of ``keys``, which may contain duplicates.

    Small key sets are broadcast. For larger sets, a Bloom filter is broadcast and only the rows
    that pass it are shuffled for the exact join. Otherwise, the whole table is shuffled.
    """
    (join_key,), size = keys.columns, measure(keys)
    if size.fits_broadcast:
        return table.join(broadcast(keys), join_key, "left_semi")
    if fits_bloom_filter(size.rows) and table.count() >= ROWS_PER_KEY * size.rows:
        table = apply_bloom_filter(table, keys)
    return table.join(keys.distinct().hint("merge"), join_key, "left_semi")


def assign_buckets(table: DataFrame, ids: DataFrame, at_most: int) -> DataFrame:
    """Return the rows matching up to ``at_most`` ids, with their bucket (``lot``) from ``ids``.

    A hash index of the ids is broadcast to avoid shuffling the table. Hash collisions cause about
    one row in a thousand to also be returned with another id's bucket. Falls back to a sort-merge
    join if the index is too large to broadcast.
    """
    id_col = ids.columns[0]
    if at_most * BYTES_PER_ENTRY > FILTER_BYTES:
        return prefilter_by_ids(table, ids.select(id_col)).join(
            ids.distinct().hint("merge"), id_col
        )
    block_expr = (
        f"pmod(xxhash64({id_col}), {at_most // ENTRIES_PER_BLOCK + 1}) AS _block"
    )
    fingerprint_expr = f"(hash({id_col}) & {-MAX_BUCKETS})"
    hash_index = ids.groupBy(expr(block_expr)).agg(
        expr(f"collect_set({fingerprint_expr} | lot) AS _entries")
    )
    return (
        table.selectExpr("*", block_expr, f"{fingerprint_expr} AS _mark")
        .join(broadcast(hash_index), "_block")
        .withColumn("_entry", explode("_entries"))
        .filter(f"(_entry & {-MAX_BUCKETS}) = _mark")
        .select(*table.columns, expr(f"_entry & {MAX_BUCKETS - 1} AS lot"))
    )


def prefilter_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter the table by integer ``ids`` without a shuffle, allowing a few false positives.

    If the ids do not fit in one Bloom filter, they are split into ranges that are scanned in turn,
    each with its own filter. The range predicates are pushed down to the scan for file skipping.
    """
    (id_col,), num_ranges = ids.columns, math.ceil(
        ids.count() * BYTES_PER_KEY / FILTER_BYTES
    )
    if num_ranges <= 1:
        return apply_bloom_filter(table, ids)
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points_expr = percentile_approx(id_col, quantiles, 100 * num_ranges)
    min_id, split_points, max_id = ids.agg(
        F.min(id_col), split_points_expr, F.max(id_col)
    ).first()
    bounds = pairwise(sorted({min_id - 1, *split_points, max_id}))
    predicates = (col(id_col).between(lower + 1, upper) for lower, upper in bounds)
    chunks = (
        materialize(apply_bloom_filter(table.filter(in_range), ids.filter(in_range)))
        for in_range in predicates
    )
    return reduce(DataFrame.union, chunks)


def fits_bloom_filter(num_keys: int) -> bool:
    return num_keys * BYTES_PER_KEY <= FILTER_BYTES


def apply_bloom_filter(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that pass a Bloom filter of the keys. Callers must check ``fits_bloom_filter``."""
    (key_col,) = keys.columns
    flagged = (
        KeyBloomFilter.of(keys, key_col).broadcast().test(table, "_maybe", key_col)
    )
    return flagged.filter("_maybe").drop("_maybe")
