"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pairgate.operators.balance import measure, salted_join
from pairgate.operators.lookup import fits_bloom_filter, apply_bloom_filter
from pairgate.sources.storage import stored


def column(source: Column | str) -> Column:
    """Return a Column unchanged, or resolve a literal column name, which may contain dots."""
    return col(f"`{source.replace('`', '``')}`") if isinstance(source, str) else source


def text_or_empty(source: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(source).cast("string"), lit(""))


def pack_row(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Pack the input columns into a struct named ``row`` to avoid name collisions."""
    return struct(*map(column, df.columns if cols is None else cols)).alias("row")


def unpack_row(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Select the fields of ``row``, then ``result_cols``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    expanded = df.select(pack_row(df), struct_col.alias("result")).select(
        "row", "result.*"
    )
    return unpack_row(expanded, expanded.columns[1:])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative operation, in O(n log n)."""

    def scan(initial: Column) -> Column:
        max_exponent = floor(log2(greatest(size(initial), lit(1)))).cast("int")
        strides = transform(
            sequence(lit(0), max_exponent), lambda k: F.pow(2, k).cast("int")
        )
        return aggregate(strides, initial, apply_stride)

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(values.cast("array<bigint>"), scan)


class LookupTable:
    """A materialized table, uniquely keyed by its first column, for joining to larger tables.

    Its size is measured once. A small table is broadcast; otherwise a shuffle join is used, with
    salting for keys that are hot on the other side.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        self.size = measure(table)

    def onto(
        self, facts: DataFrame, on: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join this table to ``facts`` on column ``on``, which defaults to the table's key name."""
        key = self.table.columns[0]
        on = on or key
        table = self.table.withColumnRenamed(key, on)
        if self.size.fits_broadcast:
            return facts.join(broadcast(table), on, how)
        # A packed row may contain maps, which Spark cannot hash.
        hashable_cols = [name for name in facts.columns if name != "row"]
        return salted_join(facts, table, on, how, dealt_by=hashable_cols)

    def pick(self, facts: DataFrame) -> DataFrame:
        """Run a selective inner join. A Bloom filter avoids shuffling unmatched fact rows."""
        if not self.size.fits_broadcast and fits_bloom_filter(self.size.rows):
            facts = apply_bloom_filter(facts, self.table.select(self.table.columns[0]))
        return self.onto(facts)


def sample_per_class(examples: DataFrame, rows_per_class: int) -> DataFrame:
    """Return a stratified sample of about ``rows_per_class`` distinct rows per ``label``.

    Rows are sampled by a hash of ``text``, so the sample does not depend on IDs or partitioning.
    Each label's sampling rate is based on its distinct hashes, so duplicates do not use its quota.
    """
    labelled = examples.filter(col("label").isNotNull())
    text_hash = xxhash64("text")
    class_counts = LookupTable(
        stored(labelled.groupBy("label").agg(count_distinct(text_hash).alias("count")))
    )
    (min_count,) = class_counts.table.agg(zeroifnull(F.min("count"))).first()
    hash_fraction = pmod(text_hash, lit(2**52)) / 2**52
    # This pre-filter does not use the label, so Spark can push it below any join that adds labels.
    candidates = labelled.filter(hash_fraction * min_count < rows_per_class)
    sampled = class_counts.onto(candidates).filter(
        hash_fraction * col("count") < rows_per_class
    )
    return sampled.drop("count").distinct()
