"""Replay a stored table as a stream, ordered by a timestamp column.

Rows are unordered across a table's files, so the file source cannot split them into chronological
batches. A table that fits in one micro-batch is therefore streamed in place. A larger one is first
partitioned into time ranges ("deliveries") in a single pass without a shuffle, and these are moved
one at a time into the stream's input folder.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx, unix_millis

from pairgate.functions.times import DAY_MS, floor_div
from pairgate.sources.batch_tables import CODEC
from pairgate.sources.storage import FileStore, child_path
from pairgate.sources.tables import get_batch_bytes, stream_files

_DELIVERY_PREFIX = "delivery="

# Row groups cannot be split across tasks. A delivery may be a single file, so with Parquet's default
# 128 MB of compressed data per row group, one core would parse it while the others sit idle.
ROW_GROUP_BYTES = 2 << 20


def replay_in_order(
    spark: SparkSession,
    path: str,
    schema: str,
    time_col: str,
    folder: str,
    filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Iterator[DataFrame]:
    """Yield the table's stream once per delivery; the caller must drain it each time.

    ``filter_rows`` selects the rows to replay, and any deliveries are staged in ``folder``. A
    resumed replay follows its original plan: an in-place replay picks up new files, whereas a table
    that was partitioned into deliveries must not have changed.
    """
    file_store = FileStore(spark, folder)
    plan_path = child_path(folder, "plan.json")
    table_bytes = FileStore(spark, path).size(path)
    batch_bytes = get_batch_bytes(spark)
    if not file_store.exists(plan_path):
        file_store.write_text(
            plan_path,
            json.dumps(
                {
                    "size": table_bytes,
                    "deliveries": math.ceil(table_bytes / batch_bytes),
                }
            ),
        )
    plan = json.loads(file_store.read_text(plan_path))
    if plan["deliveries"] <= 1:
        yield filter_rows(
            stream_files(
                spark, path, schema, maxBytesPerTrigger=max(batch_bytes, plan["size"])
            )
        )
        return
    if table_bytes != plan["size"]:
        raise ValueError(f"{path} has changed since its replay in {folder} began")
    rows = filter_rows(spark.read.schema(schema).parquet(path))
    replay = TableReplay(
        rows, delivery_by_volume(rows, time_col, plan["deliveries"]), folder
    )
    for _ in replay.deliveries():
        yield replay.stream()


def delivery_by_day(time_col: str) -> Column:
    """Assign one delivery number to each UTC day of ``time_col``."""
    return floor_div(unix_millis(time_col), DAY_MS)


def delivery_by_volume(rows: DataFrame, time_col: str, num_deliveries: int) -> Column:
    """Assign rows to two or more similarly sized deliveries, keeping equal timestamps together."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = rows.agg(
        percentile_approx(unix_millis(time_col), quantiles)
    ).collect()[0][0] or [0]
    boundaries_sql = ", ".join(f"{boundary}L" for boundary in boundaries)
    return expr(
        f"size(filter(array({boundaries_sql}), cut -> cut < unix_millis({time_col})))"
    )


class TableReplay:
    """Stages a table's rows and releases them to a stream in ascending ``delivery`` order.

    Reusing a folder resumes the replay with the remaining deliveries.
    """

    def __init__(self, rows: DataFrame, delivery: Column, folder: str) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema.toNullable().toDDL()
        self._no_rows = rows.limit(0)
        self._files = FileStore(self._spark, folder)
        self._inbox = child_path(folder, "inbox")
        marker_path = child_path(folder, "sorted.txt")
        if not self._files.exists(marker_path):
            staging_name = f"waiting-{uuid.uuid4().hex}"
            writer = rows.withColumn("delivery", delivery).write.partitionBy("delivery")
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.parquet(child_path(folder, staging_name), compression=CODEC)
            self._files.make_folder(self._inbox)
            self._files.write_text(marker_path, staging_name)
        self._waiting = child_path(folder, self._files.read_text(marker_path))

    def stream(self) -> DataFrame:
        """Return a stream of all released deliveries, including those released later."""
        return stream_files(self._spark, f"{self._inbox}/*", self._schema)

    def deliveries(self) -> Iterator[int]:
        """Release one delivery per iteration and yield its number; the caller then runs the stream.

        A resumed replay first yields the last released delivery, in case it was not processed.
        """
        yield from self._numbers(self._inbox)[-1:]
        for delivery_no in self._numbers(self._waiting):
            name = f"{_DELIVERY_PREFIX}{delivery_no}"
            self._files.move(
                child_path(self._waiting, name), child_path(self._inbox, name)
            )
            yield delivery_no

    def close(self) -> None:
        """Release a final, empty delivery."""
        self._no_rows.write.mode("ignore").parquet(child_path(self._inbox, "closing"))

    def rows_of(self, delivery_no: int) -> DataFrame:
        """Read the rows of a released delivery."""
        folder = child_path(self._inbox, f"{_DELIVERY_PREFIX}{delivery_no}")
        return self._spark.read.schema(self._schema).parquet(folder)

    def _numbers(self, folder: str) -> list[int]:
        names = self._files.names(folder)
        return sorted(
            int(name.removeprefix(_DELIVERY_PREFIX))
            for name in names
            if name.startswith(_DELIVERY_PREFIX)
        )
