"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task. This module builds a
histogram first, then uses a sliced running count to find the value at the target rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from pairgate.operators.balance import hot_keys, salted_join
from pairgate.operators.ordered import with_running_aggregates, total
from pairgate.sources.storage import materialize


def summarize_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute per-group ``size``, ``mean``, ``maximum`` and ``p<percentile>`` of an integer column.

    Percentile p of n values is the value at rank ceil(p * n / 100), in ascending order.
    """
    value_counts = df.groupBy(
        struct(*group_cols).alias("of"), col(value_col).alias("value")
    ).count()
    histogram = materialize(value_counts)
    group_sizes = histogram.groupBy("of").agg(F.sum("count").alias("size"))
    ranked = with_running_aggregates(
        histogram, ["of"], ["value"], stored=True, below=total("count")
    )
    return (
        salted_join(ranked, group_sizes, "of", hot=hot_keys(histogram, "of"))
        .groupBy("of", "size")
        .agg(
            expr(
                "CAST(sum(CAST(value AS DECIMAL(20)) * count) AS DOUBLE) / size AS mean"
            ),
            F.max("value").alias("maximum"),
            *(
                expr(
                    f"min(value) FILTER (WHERE (below + count) * 100 >= {p} * size) AS p{p}"
                )
                for p in percentiles
            ),
        )
        .selectExpr("of.*", "* EXCEPT (of)")
    )
