"""Theta sketches and Bloom filters for cardinality estimates and membership tests on large key sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from pairgate.functions.times import floor_div, utc_day
from pairgate.sources.storage import child_path

# A theta sketch keeps at most 2**14 hashes (128 KB): exact below that, within about 1% above.
SKETCH_LOG_ENTRIES = 14

# Three keys per 64-bit word and six bits per key give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6
WORDS_PER_BLOCK = 16
BYTES_PER_KEY = 3
BLOCKS_PER_FILE = 1_000_000


def build_daily_key_sketches(records: DataFrame) -> DataFrame:
    """Compute the ``records`` count and a mergeable key ``sketch`` per UTC arrival day and topic."""
    return records.groupBy(
        utc_day(floor_div("received_us", 1000)).alias("day"), "topic"
    ).agg(
        count("*").alias("records"),
        theta_sketch_agg(xxhash64("sync_key"), SKETCH_LOG_ENTRIES).alias("sketch"),
    )


def estimate_key_overlap(sketches: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Estimate distinct keys on each topic, on either and on both, per ``day`` and overall (null day)."""
    topic_sketches = (
        theta_union_agg(when(col("topic") == topic, col("sketch")), SKETCH_LOG_ENTRIES)
        for topic in topics
    )
    daily_rollup = sketches.rollup("day").agg(F.sum("records"), *topic_sketches)
    merged = daily_rollup.toDF("day", "records", "one", "two")
    return merged.select(
        "day",
        "records",
        theta_sketch_estimate("one").alias("keys_one"),
        theta_sketch_estimate("two").alias("keys_two"),
        theta_sketch_estimate(theta_union("one", "two", SKETCH_LOG_ENTRIES)).alias(
            "any_keys"
        ),
        theta_sketch_estimate(theta_intersection("one", "two")).alias("shared_keys"),
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter using under three bytes per key, stored as a table of numbered blocks.

    All bits of a key are in one word, so a membership test is an equi-join on the block number.
    The filter never has to be collected and can exceed the memory of any single machine.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, key: str = "sync_key") -> KeyBloomFilter:
        block_count = keys.count() // (KEYS_PER_WORD * WORDS_PER_BLOCK) + 1
        words = ", ".join(
            f"bit_or(IF(_word = {n}, _bits, 0))" for n in range(WORDS_PER_BLOCK)
        )
        block_numbers = keys.sparkSession.range(block_count).toDF("block_no")
        blocks = (
            keys.select(*_bloom_filter_position(key, block_count))
            .unionByName(block_numbers, allowMissingColumns=True)
            .groupBy("block_no")
            .agg(expr(f"array({words}) AS words"))
        )
        return cls(blocks, block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyBloomFilter:
        reader = spark.read.schema("block_no BIGINT, words ARRAY<BIGINT>")
        blocks = reader.orc(child_path(path, "blocks"))
        return cls(blocks, blocks.count())

    def save(self, path: str) -> None:
        """Write the filter as ORC, whose run-length encoding makes the block numbers nearly free."""
        file_count = self.block_count // BLOCKS_PER_FILE + 1
        sorted_blocks = self.blocks.repartitionByRange(
            file_count, "block_no"
        ).sortWithinPartitions("block_no")
        sorted_blocks.write.orc(child_path(path, "blocks"))

    def broadcast(self) -> KeyBloomFilter:
        """Return this filter with a broadcast hint. The caller must check that it is small enough."""
        return KeyBloomFilter(F.broadcast(self.blocks), self.block_count)

    def test(
        self, keys: DataFrame, output_col: str, key: str = "sync_key"
    ) -> DataFrame:
        """Add a membership flag to distinct keys. It is false only for definitely absent keys."""
        probed = keys.select("*", *_bloom_filter_position(key, self.block_count)).join(
            self.blocks, "block_no"
        )
        return probed.select(
            *keys.columns, expr("(words[_word] & _bits) = _bits").alias(output_col)
        )


def _bloom_filter_position(key: str, block_count: int) -> list[Column]:
    """Compute a key's block number, word index and bitmask from independent hashes."""
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(xxhash64(3, {key}), {6 * n}) & 63 AS INT))"
        for n in range(BITS_PER_KEY)
    )
    return [
        expr(f"pmod(xxhash64(1, {key}), {block_count}) AS block_no"),
        expr(f"CAST(pmod(xxhash64(2, {key}), {WORDS_PER_BLOCK}) AS INT) AS _word"),
        expr(f"{bitmask} AS _bits"),
    ]
