"""Parquet tables with idempotent batch writes.

Each batch writes to its own folder. A job that fails midway therefore retries the batch against
the previous table snapshot and overwrites only its own earlier attempt.
"""

import json
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from pairgate.operators.lookup import semi_join
from pairgate.sources.storage import FileStore, child_path, materialize, short_lived

# Segments above this row count are split into buckets of roughly this size or smaller.
BUCKET_ROWS = 100_000
MAX_BUCKETS = 1 << 16

_BATCH_FOLDER_PATTERN = re.compile(r"batch_(-?\d+)")
_LAYOUT_FILE = "_layout.json"

# Compresses JSON messages to just over half the size produced by Spark's default codec.
CODEC = "zstd"


class AppendTable:
    """An append-only table partitioned by batch. Reads include the ``batch_no`` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch_no BIGINT"

    @property
    def columns(self) -> list[str]:
        """The data column names, excluding ``batch_no``."""
        return empty_dataframe(self.spark, self.schema).columns[:-1]

    def append(self, rows: DataFrame, batch_no: int) -> None:
        partition_path = child_path(self.path, f"batch_no={batch_no}")
        rows.write.parquet(partition_path, "overwrite", compression=CODEC)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batches earlier than ``before``."""
        if not FileStore(self.spark, self.path).exists(self.path):
            return empty_dataframe(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if before is None else rows.filter(col("batch_no") < before)

    def batch(self, batch_no: int) -> DataFrame:
        """Read a single batch without listing the other partitions."""
        partition_path = child_path(self.path, f"batch_no={batch_no}")
        return (
            self.spark.read.schema(self.schema).parquet(partition_path).drop("batch_no")
        )


class _Segment(NamedTuple):
    """The changes from batches ``first`` through ``last``, stored in at most ``rows`` rows."""

    first: int
    last: int
    rows: int

    @property
    def buckets(self) -> int:
        return min(1 << ((self.rows - 1) // BUCKET_ROWS).bit_length(), MAX_BUCKETS)


class UpsertTable:
    """A merge-on-read table with one row per key and I/O cost roughly proportional to batch size.

    Each batch writes a segment of only its changed rows. Reads return the latest row per key, with
    the batch that wrote it in ``batch_no``. Large segments are bucketed by the ``place`` expression
    (the key hash by default), so that looking up a few keys opens few files.

    Once there are ``compact_after`` segments, a batch compacts the newest ones, back to the oldest
    that is no larger than all newer ones combined. A large segment is thus rewritten only after as
    many rows have changed, and the segment count grows logarithmically with the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 12,
        place: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = f"{schema}, batch_no BIGINT"
        self.keys = list(keys)
        self.compact_after = compact_after
        self._place = xxhash64(*keys) if place is None else place
        self._files = FileStore(spark, path)
        self._written: set[int] = set()

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally limited to batches earlier than ``before``.

        If given, ``among`` restricts the keys and ``columns`` selects the value columns.
        """
        segments = self._folders(before)
        if among is None or not segments:
            rows = self._scan(segments)
        else:
            rows = self._scan(segments, self._places_of(among, max(segments.values())))
            has_single_key = len(self.keys) == 1
            rows = (
                semi_join(rows, among)
                if has_single_key
                else rows.join(among, self.keys, "left_semi")
            )
        if columns is not None:
            rows = rows.select(*self.keys, *columns, "batch_no")
        return self._latest(rows) if len(segments) > 1 else rows

    def versions(
        self, before: int | None, bucket_hashes: Collection[int] | None = None
    ) -> DataFrame:
        """Read current and superseded rows from at least the buckets matching ``bucket_hashes``."""
        return self._scan(self._folders(before), bucket_hashes)

    def upsert(
        self,
        rows: DataFrame,
        batch_no: int,
        at_most: int | None = None,
        keep: str = "true",
        dealt: bool = False,
    ) -> None:
        """Insert or replace ``rows``, which must have unique keys.

        ``at_most`` is an upper bound on the row count that avoids a count action. Compaction retains
        only the existing rows that match the SQL predicate ``keep``. Set ``dealt`` to skip the
        shuffle when ``rows`` is already partitioned by ``place`` modulo a power of two.
        """
        if at_most is None:
            rows = materialize(rows)
            at_most = rows.count()
        rows = rows.withColumn("batch_no", lit(batch_no).cast("bigint"))
        segments, new_segment = self._folders(batch_no), _Segment(
            batch_no, batch_no, max(at_most, 1)
        )
        if len(segments) >= self.compact_after:
            newer_row_count = new_segment.rows
            for segment in segments:
                if segment.rows <= newer_row_count:
                    new_segment = _Segment(
                        segment.first, batch_no, newer_row_count + segment.rows
                    )
                newer_row_count += segment.rows
            to_compact = {
                segment: n
                for segment, n in segments.items()
                if segment.first >= new_segment.first
            }
            rows = self._latest(self._scan(to_compact).filter(keep).unionByName(rows))
            dealt = False
        self._write(rows, new_segment, segments, dealt)

    def accumulate(self, rows: DataFrame, batch_no: int, *agg_exprs: Column) -> None:
        """Aggregate ``rows`` by key with ``agg_exprs``, merge with stored aggregates and upsert."""
        with short_lived(self.spark):
            rows = materialize(rows.groupBy(*self.keys).agg(*agg_exprs))
            existing_rows = self.read(batch_no, among=rows.select(*self.keys))
            merged = rows.unionByName(existing_rows.drop("batch_no"))
            self.upsert(
                merged.groupBy(*self.keys).agg(*agg_exprs), batch_no, rows.count()
            )

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in self.keys))
        latest = rows.groupBy(*self.keys).agg(
            max_by(values, "batch_no").alias("latest")
        )
        return latest.select(*self.keys, "latest.*")

    def _folders(self, before: int | None) -> dict[_Segment, int]:
        """Map committed segments not superseded by compaction to bucket counts, newest first."""
        matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, self._files.names(self.path))
        )
        segments = {}
        for batch_no in sorted((int(match[1]) for match in matches), reverse=True):
            path = f"{self._path_of(batch_no)}/{_LAYOUT_FILE}"
            if (before is None or batch_no < before) and self._files.exists(path):
                metadata = json.loads(self._files.read_text(path))
                segments[_Segment(metadata["first"], batch_no, metadata["rows"])] = (
                    metadata["buckets"]
                )
                before = metadata["first"]
        return segments

    def _places_of(self, keys: DataFrame, buckets: int) -> list[int] | None:
        if buckets == 1:
            return None
        bucket_ids = keys.select(pmod(self._place, lit(buckets))).distinct()
        return [bucket_id for (bucket_id,) in bucket_ids.collect()]

    def _scan(
        self,
        segments: dict[_Segment, int],
        bucket_hashes: Collection[int] | None = None,
    ) -> DataFrame:
        paths = []
        for segment, num_buckets in segments.items():
            path = self._path_of(segment.last)
            if (
                bucket_hashes is None
                or 2 * len(bucket_hashes) >= num_buckets
                or num_buckets == 1
            ):
                paths.append(path)
            else:
                bucket_paths = {
                    f"{path}/bucket={bucket_hash % num_buckets}"
                    for bucket_hash in bucket_hashes
                }
                paths += filter(self._files.exists, bucket_paths)
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self,
        rows: DataFrame,
        new_segment: _Segment,
        retained_segments: Collection[_Segment],
        dealt: bool,
    ) -> None:
        """Write a segment, then delete any this instance wrote that no read or retry needs."""
        path = self._path_of(new_segment.last)
        if new_segment.buckets == 1:
            rows.write.parquet(path, "overwrite", compression=CODEC)
        else:
            rows = rows.withColumn(
                "bucket", pmod(self._place, lit(new_segment.buckets))
            )
            rows = rows if dealt else rows.hint("rebalance", "bucket")
            rows.write.parquet(
                path, "overwrite", partitionBy="bucket", compression=CODEC
            )
        metadata = {
            "first": new_segment.first,
            "rows": new_segment.rows,
            "buckets": new_segment.buckets,
        }
        self._files.write_text(f"{path}/{_LAYOUT_FILE}", json.dumps(metadata))

        obsolete_batches = self._written - {
            new_segment.last,
            *(segment.last for segment in retained_segments),
        }
        for batch_no in obsolete_batches:
            self._files.remove(self._path_of(batch_no))
        self._written = self._written - obsolete_batches | {new_segment.last}

    def _path_of(self, batch_no: int) -> str:
        return child_path(self.path, f"batch_{batch_no}")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)
