"""Running aggregates over ordered groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and an unpartitioned window sorts
the whole table in one. ``with_running_aggregates`` gives the same results without either
bottleneck. It samples the rows to find large groups and choose split points that divide them into
slices. The window runs within each slice, and a second window over one summary row per slice
supplies the aggregate of the preceding slices.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from pairgate.operators.balance import may_be_skewed
from pairgate.sources.storage import materialize

# Groups of more than about 65,000 rows are split into slices of about 16,000. Beyond 400 million
# rows the sample is capped, and both sizes grow proportionally. These values do not affect results.
ROWS_PER_SAMPLE = 4_096
SAMPLES_PER_LARGE_GROUP = 16
SAMPLES_PER_SLICE = 4
MAX_SAMPLES = 100_000

# Spark sizes tasks by compressed bytes, a poor estimate of the memory a sort needs. Tables with
# more than this many rows per core are therefore repartitioned to about this many rows per task.
ROWS_PER_TASK = 150_000

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate a value over a window or a slice, and how to merge partial results."""

    value: Column | str
    in_window: Callable[[Column | str], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column | str, Column | str], Column]


def latest(value: Column) -> RunningAggregate:
    """Return a running aggregate of the last non-null value."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda position: max_by(value, when(value.isNotNull(), position)),
        lambda earlier, later: coalesce(later, earlier),
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda _: F.max(value), greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda _: F.min(value), least)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 when there are no preceding rows."""
    return RunningAggregate(
        value,
        F.sum,
        lambda _: F.sum(value),
        lambda earlier, later: zeroifnull(earlier) + zeroifnull(later),
    )


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    stored: bool = False,
    last_flag: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per named aggregate, computed over the *preceding* rows of each row's group.

    Args:
        df: Input rows. They are read three times, so they are materialized first.
        group_cols: Grouping columns; empty for the whole table. Null groups are never split.
        order: Ascending sort columns. Tied rows stay in one slice, so end with a unique column.
        stored: Whether ``df`` only reads materialized rows and need not be materialized again.
        last_flag: Name of an optional extra column that is true for the last row of each group.
    """
    rows = df if stored else materialize(df)
    group_hash = xxhash64(lit(0), *group_cols, *map(isnull, group_cols))
    position = struct(group_hash.alias("_group"), *order)
    sample = (
        _sample_positions(rows.dropna(subset=list(group_cols)), position)
        if may_be_skewed(rows)
        else []
    )
    estimated_rows = (
        rows.count() if len(sample) == MAX_SAMPLES else len(sample) * ROWS_PER_SAMPLE
    )
    tasks = estimated_rows // ROWS_PER_TASK
    if split_points := _compute_split_points(sample):
        sliced = _assign_slices(rows.withColumn("_position", position), split_points)
        aggregated = _scan_slices(sliced, group_cols, order, aggregates, tasks)
    else:
        rows = _repartition_for_window(rows, group_cols, tasks)
        aggregated = rows.withColumns(
            _window_columns(group_cols, order, aggregates)
        ).withColumns(
            {name: agg.combine(lit(None), name) for name, agg in aggregates.items()}
        )
    flag_cols = [] if last_flag is None else [col("_is_last").alias(last_flag)]
    return aggregated.select(*df.columns, *aggregates, *flag_cols)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column ``name`` to each left row from the latest matching right row at or before it."""
    unioned = right.select(*join_keys, *order, name).unionByName(
        left.withColumn("_probe", monotonically_increasing_id()),
        allowMissingColumns=True,
    )
    filled = with_running_aggregates(
        unioned, join_keys, [*order, "_probe"], _found=latest(col(name))
    )
    return filled.filter("_probe IS NOT NULL").select(
        *left.columns, col("_found").alias(name)
    )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global row number, starting at 1 and sorted by ``order`` ascending."""
    counted = with_running_aggregates(df, [], order, _earlier=total(lit(1)))
    return counted.select(*df.columns, (col("_earlier") + 1).alias(name))


def _window_columns(
    group: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*group).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    agg_cols = {
        name: agg.in_window(agg.value).over(preceding)
        for name, agg in aggregates.items()
    }
    return {**agg_cols, "_is_last": lead(lit(1)).over(window).isNull()}


def _repartition_for_window(
    rows: DataFrame, group: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition for a window over ``group``, unless the input is small enough to leave to Spark."""
    if not group or tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(tasks, *group)


def _scan_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    tasks: int,
) -> DataFrame:
    slice_keys = ["_slice", *group_cols]
    summaries = (
        sliced.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(
            *(
                agg.of_slice(struct(*order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    summary_aggs = {name: replace(agg, value=name) for name, agg in aggregates.items()}
    prefix_cols = _window_columns(group_cols, ["_slice"], summary_aggs)
    prefixes = summaries.select(
        *slice_keys, *(prefix_cols[name].alias(f"_of_{name}") for name in prefix_cols)
    )

    combined = {
        name: agg.combine(f"_of_{name}", name) for name, agg in aggregates.items()
    }
    return (
        _repartition_for_window(sliced.drop("_position", "_is_cut"), slice_keys, tasks)
        .withColumns(_window_columns(slice_keys, order, aggregates))
        .join(prefixes, slice_keys, "left")
        .withColumns(
            {**combined, "_is_last": expr("_is_last AND _of__is_last IS NOT FALSE")}
        )
    )


def _sample_positions(rows: DataFrame, position: Column) -> list[Row]:
    """Collect a sorted sample of rows as (group hash, JSON-encoded position) pairs."""
    return (
        rows.sample(1 / ROWS_PER_SAMPLE, seed=0)
        .select(position.alias("position"))
        .orderBy(xxhash64("position"))
        .limit(MAX_SAMPLES)
        .orderBy("position")
        .select("position._group", to_json("position", _EXACT_TIMES))
        .collect()
    )


def _compute_split_points(sample: Sequence[Row]) -> dict[int, list[str]]:
    """Map the hash of each large group to its sorted, JSON-encoded split points."""
    positions_by_group = defaultdict(list)
    for group_hash, position in sample:
        positions_by_group[group_hash].append(position)
    return {
        group_hash: positions[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]
        for group_hash, positions in positions_by_group.items()
        if len(positions) >= SAMPLES_PER_LARGE_GROUP
    }


def _assign_slices(
    rows: DataFrame, split_points: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Add ``_slice``: the count of split points up to the row, or the hash of an unsplit group.

    Each projection is one step of a binary search, which keeps the search in generated code.
    """
    points = [point for group_points in split_points.values() for point in group_points]
    hashes = ", ".join(f"{group_hash}L" for group_hash in split_points)
    points_schema = ArrayType(rows.schema["_position"].dataType)
    rows = rows.selectExpr(
        "*", f"_position._group IN ({hashes}) AS _is_cut", "0 AS _slice"
    )
    for stride in (1 << bit for bit in reversed(range(len(points).bit_length()))):
        pivots_json = lit(f"[{','.join(points[stride - 1 :: 2 * stride])}]")
        pivot = get(from_json(pivots_json, points_schema, _EXACT_TIMES), col("_slice"))
        slice_bit = when(col("_is_cut") & (pivot <= col("_position")), 1).otherwise(0)
        rows = rows.withColumn("_slice", col("_slice") * 2 + slice_bit)
    return rows.withColumn("_slice", expr("IF(_is_cut, _slice, _position._group)"))
