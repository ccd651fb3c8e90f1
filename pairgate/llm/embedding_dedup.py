"""Find near-duplicate embeddings using tiled int8 products, matching double-precision results.

Identical vectors are deduplicated first. The distinct vectors are quantized into int8 tiles, which
are paired round-robin so that tasks are balanced regardless of the data. Error bounds resolve
nearly all pairs (see ``int8_tiles``); only the uncertain ones are rechecked in full precision.

By default the search is exact, and its cost is quadratic in the number of distinct vectors.
``Routing`` uses locality-sensitive hashing (LSH) to trade a bounded false negative rate for far
fewer comparisons.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from pairgate.llm import int8_tiles
from pairgate.llm.batches import to_list_array
from pairgate.llm.components import ConnectedComponents
from pairgate.llm.frames import LookupTable, column
from pairgate.sources.storage import short_lived, stored


@dataclass(frozen=True)
class Routing:
    """Random hyperplane LSH with ``routes`` hash tables of ``planes`` hyperplanes each.

    Two vectors are compared if they share a bucket in any table, which leaves about
    ``routes / 2 ** planes`` of all pairs. With zero planes, all pairs are compared.
    """

    planes: int = 0
    routes: int = 1

    @classmethod
    def missing(cls, max_miss_rate: float, threshold: float, planes: int) -> "Routing":
        """Use the fewest hash tables that meet ``max_miss_rate`` for pairs at the threshold."""
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** planes
        return cls(
            planes,
            (
                math.ceil(math.log(max_miss_rate, table_miss_rate))
                if table_miss_rate
                else 1
            ),
        )

    def buckets(self, vector_col: str) -> Column:
        """Return the vector's bucket in each hash table, with one sign bit per hyperplane."""

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            dims = vectors.value_lengths().to_numpy()
            bucket_ids = np.zeros((len(vectors), self.routes), np.int32)
            for dim in np.unique(dims):
                matrix = int8_tiles.to_scaled_matrix(vectors.filter(dims == dim))
                for route in range(self.routes):
                    normals = np.random.default_rng(route).normal(
                        size=(dim, self.planes)
                    )
                    bucket_ids[dims == dim, route] = (
                        matrix @ normals > 0
                    ) @ 2 ** np.arange(self.planes)
            return to_list_array(
                bucket_ids.ravel(), np.arange(len(vectors) + 1) * self.routes
            )

        return (
            arrow_udf(hash_vectors, "array<int>")(vector_col)
            if self.planes
            else lit([0])
        )


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    vec_id: Column | str = "vec_id",
    embedding: Column | str = "embedding",
    tile_rows: int = 4_096,
    routing: Routing = Routing(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors of the same dimension are linked if their cosine similarity is at least ``threshold``.
    ``n_links`` counts the other directly linked rows, including identical vectors and duplicate
    rows. ``component_id`` is the smallest ID in the connected component, and that vector is kept.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links.
    Neither does a row with a null ID, which is kept with a null component. Rows with the same ID
    belong to the same component. Other columns are ignored, and empty input produces empty output.
    ``tile_rows`` limits memory per task and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")

    def verify_pairs(candidates: pa.Table) -> pa.Table:
        return int8_tiles.verify_uncertain_pairs(candidates, threshold)

    rows = _with_fingerprints(
        embeddings, column(vec_id).cast("long"), column(embedding)
    )
    with short_lived(embeddings.sparkSession) as persist_result:
        distinct_vectors = stored(
            rows.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("original"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
            .withColumn("id", monotonically_increasing_id())
        )
        tile_pairs = _pair_tiles(_build_tiles(distinct_vectors, routing, tile_rows))
        screen = partial(int8_tiles.screen, threshold=threshold)
        screened = stored(tile_pairs.mapInArrow(screen, int8_tiles.SCREENED_SCHEMA))
        verified = stored(
            screened.filter("doubts IS NOT NULL")
            .join(distinct_vectors.drop("fingerprint"), "id")
            .groupBy("meeting")
            .applyInArrow(verify_pairs, int8_tiles.LINKS_SCHEMA)
        )
        links = screened.select(*verified.columns).union(verified).filter("links > 0")
        return persist_result(
            _propagate_links_to_rows(rows.drop("vector"), distinct_vectors, links)
        )


def _with_fingerprints(
    embeddings: DataFrame, vec_id: Column, vector: Column
) -> DataFrame:
    """Add a 128-bit fingerprint to each vector that is eligible for matching."""
    is_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    is_valid = vec_id.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    hashes = (F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2))
    fingerprint = when(is_valid, concat_ws("-", *hashes))
    return embeddings.select(vec_id, vector, fingerprint).toDF(
        "vec_id", "vector", "fingerprint"
    )


def _build_tiles(
    distinct_vectors: DataFrame, routing: Routing, tile_rows: int
) -> DataFrame:
    """Hash-partition the vectors of each cell (dimension, hash table and bucket) into tiles."""
    bucketed = (
        distinct_vectors.withColumns(
            {"dim": size("vector"), "buckets": routing.buckets("vector")}
        )
        .select("*", posexplode("buckets").alias("route", "bucket"))
        .withColumn("cell", concat_ws(" ", "dim", "route", "bucket"))
        .withColumn("earlier", F.slice("buckets", 1, col("route")))
    )
    tile_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    with_counts = (
        LookupTable(stored(tile_counts)).onto(bucketed).drop("buckets", "fingerprint")
    )
    tiles = with_counts.withColumn("tile", pmod(xxhash64("id"), "tiles")).groupBy(
        "cell", "tile"
    )
    return stored(tiles.applyInArrow(int8_tiles.as_tile, int8_tiles.TILE_SCHEMA))


def _pair_tiles(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and with the next half of its cell's tiles, wrapping around."""
    # With an even number of tiles, avoid pairing opposite tiles twice.
    max_step_sql = "IF(tile < tiles DIV 2, tiles DIV 2, (tiles - 1) DIV 2)"
    partners = expr(
        f"transform(sequence(0, {max_step_sql}), step -> (tile + step) % tiles)"
    )
    left = tiles.withColumn("partner", explode(partners))
    right = tiles.selectExpr("cell", "tile AS partner", "vectors AS partner_vectors")
    # Tiles are small but compute-heavy, so data size must not determine the partition count.
    cores = tiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(max(2 * tiles.count(), 1), 32 * cores)
    left, right = (
        side.repartition(num_partitions, "cell", "partner") for side in (left, right)
    )
    return left.join(right.hint("merge"), ["cell", "partner"])


def _propagate_links_to_rows(
    rows: DataFrame, distinct_vectors: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate link counts and components from the distinct vectors to all input rows."""
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    link_counts = distinct_vectors.join(totals, "id", "left").select(
        "fingerprint", "original", n_links
    )
    rows = stored(
        LookupTable(stored(link_counts.filter("n_links > 0"))).onto(rows, how="left")
    )
    forest = (
        links.select("id", "root")
        .distinct()
        .join(distinct_vectors, "id")
        .select("original", "root")
    )
    components = ConnectedComponents(forest.union(rows.select("vec_id", "original")))
    return components.label(
        rows.fillna({"n_links": 0}), "vec_id", "component_id"
    ).selectExpr("vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept")
