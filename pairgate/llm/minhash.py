"""Near-duplicate detection with min-max hashing, verifying every match on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH band, directly or transitively, form a candidate cluster.
   Each belongs to exactly one cluster, so its set is not shuffled once per band.
3. Sets are compared in groups. Each task counts exact intersections and returns a spanning forest
   instead of all pairs. A cluster too large for one group is hash-partitioned into tiles, and each
   tile is compared with the next in a ring. The cluster's most typical document (the hub) is
   replicated to every group. This connects a large family of near duplicates in linear time, even
   if each one matches only the original.
4. Matches missed by the ring are resolved exactly. A document outside its cluster's largest
   component can gain an edge only if enough of its shingles occur in other components, and only to
   a document that contains some of the rarest of them (prefix filtering). This splits a cluster
   chained together by boilerplate into subclusters, each of which gets its own ring pass. All-pairs
   tile comparison runs only on what is still disconnected after that.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pairgate.llm.batches import lengths_to_offsets, map_texts
from pairgate.llm.components import ConnectedComponents, merge_roots
from pairgate.llm.frames import LookupTable, column, pack_row, text_or_empty
from pairgate.llm.shingles import (
    SKETCH_TYPE,
    Banding,
    count_intersections,
    shingle_sets,
)
from pairgate.sources.storage import short_lived, stored

# A ring of up to three tiles already compares every pair of tiles.
_RING_TILES = 3

# One ring pass over each cluster, then one over each of its subclusters.
_RING_PASSES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two sets to match.
        band_rows: Signature values per band. More rows give smaller clusters but need more bands.
        miss_probability: Probability that a pair exactly at the threshold shares no band.
        tile_shingles: Approximate maximum shingles per tile. Does not affect results.
        tile_documents: Approximate maximum documents per tile. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss_probability: float = 1e-5
    tile_shingles: int = 400_000
    tile_documents: int = 1_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest integer id in the connected component; that document is kept.
    Words are split on ASCII whitespace, and texts are never truncated. A text that is null or has
    no words matches nothing. A row with a null id also matches nothing and is kept with a null
    component. Rows that share an id are treated as one document, with the matches of all their
    texts. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        column(doc_id).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    with short_lived(docs.sparkSession) as persist_result:
        sketches = stored(_compute_sketches(texts, similarity))
        representatives = stored(
            sketches.filter("id IS NOT NULL AND n_shingles > 0")
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("bands").alias("bands"),
            )
        )
        components = _verify_clusters(
            texts, _cluster_by_band(representatives), similarity
        )

        originals = LookupTable(
            representatives.filter("copies > 1").selectExpr(
                "fingerprint", "id AS original"
            )
        )
        node = when(col("id").isNotNull(), coalesce("original", "id"))
        nodes = originals.onto(sketches.drop("bands"), how="left").withColumn(
            "node", node
        )
        result = components.label(nodes, "node", "component_id").selectExpr(
            "id AS doc_id", "n_shingles", "component_id", "id <=> component_id AS kept"
        )
        return persist_result(result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: Column | str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, deduplicated by id and text."""
    labeled = near_duplicates(docs, similarity, doc_id, text).filter(
        "doc_id IS NOT NULL"
    )
    id_counts = labeled.groupBy(col("doc_id").alias("id"), "kept").count()
    duplicate_ids = stored(id_counts.filter("NOT kept OR count > 1").drop("count"))
    rows = docs.select(
        pack_row(docs),
        column(doc_id).cast("long").alias("id"),
        text_or_empty(text).alias("text"),
    )
    result = (
        LookupTable(duplicate_ids.select("id"))
        .onto(rows, how="left_anti")
        .select("row")
    )
    if (
        repeated_kept_ids := LookupTable(duplicate_ids.filter("kept").select("id"))
    ).size.rows:
        deduplicated = repeated_kept_ids.onto(rows, how="left_semi").dropDuplicates(
            ["id", "text"]
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = Banding.reaching(
        similarity.threshold, similarity.band_rows, similarity.miss_probability
    )

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        return banding.sketch(shingle_sets(chunk, similarity.shingle_words))

    sketch_col = map_texts(sketch_chunk, SKETCH_TYPE, "text")
    return texts.select("id", sketch_col.alias("sketch")).select("id", "sketch.*")


def _cluster_by_band(representatives: DataFrame) -> DataFrame:
    """Return documents that share a band, with ``cluster`` and ``contacts`` (total bucket size)."""
    bands = representatives.select("id", "n_shingles", explode("bands").alias("band"))
    return _cluster_by_bucket(
        bands, _aggregate_buckets(bands, "band").filter("size > 1")
    )


def _aggregate_buckets(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("id").alias("first"), count("*").alias("size"))


def _cluster_by_bucket(doc_keys: DataFrame, buckets: DataFrame) -> DataFrame:
    """Cluster documents that share a bucket by connecting each to the bucket's smallest id."""
    matched = LookupTable(stored(buckets)).pick(doc_keys)
    edges = stored(
        matched.groupBy("id", "n_shingles", "first").agg(F.sum("size").alias("size"))
    )
    members = edges.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.sum("size").alias("contacts")
    )
    return stored(
        ConnectedComponents(edges.select("id", "first")).label(members, "id", "cluster")
    )


def _verify_clusters(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> ConnectedComponents:
    """Return the connected components of all verified matches within the candidate clusters."""

    def with_shingles(candidates: DataFrame) -> DataFrame:
        shingle_fn = partial(shingle_sets, width=similarity.shingle_words)
        shingles = map_texts(shingle_fn, "array<bigint>", "text")
        return (
            LookupTable(stored(candidates))
            .pick(texts)
            .withColumn("shingles", shingles)
            .drop("text")
        )

    tile = pmod(xxhash64("id"), "tiles")
    ring = array_distinct(array(tile, (tile + 1) % col("tiles")))
    groups = when(col("id") == col("hub"), expr("sequence(0, tiles - 1)")).otherwise(
        ring
    )
    hub = max_by("id", struct("contacts", "id")).alias("hub")

    components = None
    for _ in range(_RING_PASSES):
        tile_counts = members.groupBy("cluster").agg(
            _tile_count(similarity).alias("tiles"), hub
        )
        large_clusters = LookupTable(stored(tile_counts.filter("tiles > 1")))
        tiled = large_clusters.onto(members, how="left").fillna({"tiles": 1})
        tiled_sets = with_shingles(tiled.select("id", "cluster", "tiles", "hub"))
        edges = _meet(tiled_sets, groups, similarity)
        components = ConnectedComponents(
            edges if components is None else components.links.union(edges)
        )

        if large_clusters.table.filter(col("tiles") > _RING_TILES).isEmpty():
            return components
        unresolved = components.label(
            tiled.filter(col("tiles") > _RING_TILES), "id", "component"
        )
        sets = stored(
            with_shingles(unresolved.select("id", "n_shingles", "cluster", "component"))
        )
        if (members := _cluster_by_prefix_filter(sets, similarity.ratio)) is None:
            return components

    remaining_sets = LookupTable(stored(members.select("id", "cluster"))).pick(
        sets.drop("cluster")
    )
    return ConnectedComponents(
        components.links.union(_remaining_links(remaining_sets, similarity))
    )


def _flag_outside_largest_component(sets: DataFrame) -> DataFrame:
    """Add a ``loose`` flag for sets outside their cluster's largest component (the ``core``).

    Also adds ``fewest``, the size of the cluster's smallest set.
    """
    component_stats = sets.groupBy("cluster", "component").agg(
        count("*").alias("count"), F.min(size("shingles")).alias("fewest")
    )
    cores = component_stats.groupBy("cluster").agg(
        max_by("component", struct("count", "component")).alias("core"),
        F.min("fewest").alias("fewest"),
    )
    return (
        LookupTable(stored(cores))
        .onto(sets)
        .withColumn("loose", expr("component != core"))
    )


def _cluster_by_prefix_filter(sets: DataFrame, ratio: Fraction) -> DataFrame | None:
    """Recluster the sets that can still gain an edge, or return None if there are none.

    The output has the same columns as ``_cluster_by_band``. A set that needs an overlap of ``k``
    shingles cannot reach it with only its ``k - 1`` most frequent ones. Every match must therefore
    contain one of its remaining shingles, which are used as probes.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("shingle", explode("shingles")).drop("shingles")
        return exploded.withColumn("shingle", xxhash64("cluster", "shingle"))

    flagged = _flag_outside_largest_component(sets).withColumn(
        "needed", _min_overlap(ratio)
    )
    shingle_stats = (
        explode_shingles(sets)
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("component") < F.max("component")).alias("shared"),
        )
    )
    shared_shingles = LookupTable(stored(shingle_stats.filter("shared").drop("shared")))
    candidate_scores = (
        shared_shingles.onto(explode_shingles(flagged.filter("loose")))
        .groupBy("id", "needed")
        .agg(count("*").alias("count"), F.sum("holders").alias("typicality"))
        .filter("count >= needed")
        .groupBy("id")
        .agg(F.max("typicality").alias("typicality"))
    )
    if not (candidates := LookupTable(stored(candidate_scores))).size.rows:
        return None

    postings = explode_shingles(
        candidates.onto(flagged, how="left").filter("typicality > 0 OR NOT loose")
    )
    probes = (
        shared_shingles.onto(postings.filter("loose"))
        .groupBy("id", "needed")
        .agg(
            sort_array(collect_set(struct("holders", "shingle")), False).alias("ranked")
        )
        .select("id", inline(F.slice("ranked", col("needed"), size("ranked"))))
    )
    members = _cluster_by_bucket(
        postings.select("id", "n_shingles", "shingle"),
        _aggregate_buckets(probes, "shingle"),
    )
    # Many duplicates contain every probe, so score on all shared shingles to identify the original.
    return candidates.onto(members, how="left").selectExpr(
        "id", "n_shingles", "cluster", "zeroifnull(typicality) AS contacts"
    )


def _min_overlap(ratio: Fraction) -> Column:
    """Return the minimum overlap needed to match a set of at least ``fewest`` shingles."""
    numerator = ratio.numerator
    denominator = ratio.denominator
    set_size = "BIGINT(size(shingles))"
    combined_size = "(BIGINT(size(shingles)) + fewest)"
    return greatest(
        expr(f"({set_size} * {numerator} - 1) DIV {denominator} + 1"),
        expr(f"({combined_size} * {numerator} - 1) DIV {numerator + denominator} + 1"),
    ).cast("int")


def _remaining_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find edges from sets outside a cluster's largest component to any set in that cluster."""
    flagged = _flag_outside_largest_component(sets)
    tile_counts = flagged.groupBy("cluster").agg(
        _tile_count(similarity, col("loose")).alias("loose_tiles"),
        _tile_count(similarity, ~col("loose")).alias("core_tiles"),
    )
    tiled = LookupTable(stored(tile_counts.filter("loose_tiles > 0"))).onto(flagged)
    # Loose tiles are numbered upwards from 0 and core tiles downwards from -1.
    tile = expr(
        "IF(loose, pmod(xxhash64(id), loose_tiles), -1 - pmod(xxhash64(id), core_tiles))"
    )
    paired_tiles = expr("sequence(IF(loose, -core_tiles, 0), loose_tiles - 1)")
    groups = transform(paired_tiles, lambda other: sort_array(array(tile, other)))
    return _meet(tiled, groups, similarity)


def _tile_count(similarity: SimilarityConfig, among: Column | None = None) -> Column:
    tile_fraction = greatest(
        col("n_shingles") / similarity.tile_shingles, lit(1 / similarity.tile_documents)
    )
    tile_fraction = least(tile_fraction, lit(1.0))
    return ceil(F.sum(tile_fraction if among is None else when(among, tile_fraction)))


def _meet(sets: DataFrame, meetings: Column, similarity: SimilarityConfig) -> DataFrame:
    """Compare sets within each group in ``meetings`` (at most two tiles) and return the edges."""
    grouped = (
        sets.select("cluster", "id", "shingles", explode(meetings).alias("meeting"))
        .groupBy("cluster", "meeting")
        .agg(collect_set(struct("id", "shingles")).alias("members"))
    )
    build_forests = partial(_spanning_forests, ratio=similarity.ratio)
    return grouped.select("members").mapInArrow(build_forests, "node long, hook long")


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sets = batch["members"].flatten().flatten()
        ids = ids.to_numpy()
        values = sets.flatten().to_numpy()
        offsets = lengths_to_offsets(sets.value_lengths().to_numpy())
        parent_ids = ids.copy()
        for start, end in pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            sizes = np.diff(offsets[start : end + 1])
            overlaps = count_intersections(values[offsets[start] : offsets[end]], sizes)
            # Minimum intersection for each pair, given the sum of its sizes, scaled to an integer.
            required = np.add.outer(sizes, sizes) * ratio.numerator
            edges = np.nonzero(
                overlaps * np.int64(ratio.numerator + ratio.denominator) >= required
            )
            roots = merge_roots(np.arange(end - start), *edges)
            np.minimum.at(parent_ids[start:end], roots, ids[start:end])
            parent_ids[start:end] = parent_ids[start:end][roots]
        yield pa.record_batch({"node": ids, "hook": parent_ids}).filter(
            ids != parent_ids
        )
