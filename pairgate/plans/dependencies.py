"""Dependency graphs, call graphs and processing order for joined releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, col, explode

from pairgate.functions.json_values import JsonAccessor
from pairgate.functions.keys import VALUE, dispatch_by_topic, build_key, other_topic
from pairgate.functions.layout import BOOLEAN, LONG, cast_to_layout, cast_scalars
from pairgate.operators.balance import salted_join
from pairgate.operators.calls import call_edges, call_usage
from pairgate.operators.decode import HEADER_COLUMNS
from pairgate.operators.graph import DependencyGraph
from pairgate.operators.ordered import with_row_number
from pairgate.operators.pairing import (
    with_decisions,
    join_first_pairs,
    aggregate_key_states,
    get_record_for_topic,
    get_joined_pairs,
)
from pairgate.plans.releases import (
    MANIFEST_PATHS,
    META,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_release_records,
)
from pairgate.sources.storage import materialize

_DEPENDENCIES = VALUE.at(f"{MANIFEST_PATHS[REPO]}.dependencyData.dependencies")
_CALL_GRAPH = VALUE.at("payload")

# A dependency resolves to the release at the lower bound of its first version constraint.
_TARGET_PATHS = ("groupId", "artifactId", "versionConstraints.0.lowerBound")


def synced_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each joined release's dependencies with their status: joined, waiting or unknown."""

    def build_dependency_sql(dependency: JsonAccessor) -> str:
        return f"""struct(
            {_target_key_sql(dependency)} AS target_key,
            {dependency.at("scope").text} AS dependency_scope,
            {dependency.at("optional").scalar(BOOLEAN)} IS TRUE AS is_optional)"""

    dependencies_sql = _DEPENDENCIES.each(build_dependency_sql)
    joined_df, states = _load_paired_details(
        spark, sf_dir, REPO, _DEPENDENCIES, dependencies_sql
    )
    dependencies = materialize(
        joined_df.selectExpr(
            "sync_key", "posexplode(details) AS (dependency_no, dependency)"
        ).select("sync_key", "dependency_no", "dependency.*")
    )
    targets = states.selectExpr("sync_key AS target_key", "join_done")
    return salted_join(dependencies, targets, "target_key", "left").selectExpr(
        *dependencies.columns,
        "decode(join_done, true, 'joined', false, 'waiting', 'unknown') AS target_status",
    )


def synced_call_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the call graphs of joined releases into an edge table, with each callee's origin."""
    joined_df, _ = _load_paired_details(
        spark, sf_dir, META, _CALL_GRAPH, _call_graph_sql()
    )
    return call_edges(materialize(joined_df.select("sync_key", "details.*")))


def dependency_call_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link the call graphs of joined releases and report which declared dependencies are called."""
    parsed_df = read_release_records(
        spark, sf_dir, parts={REPO: [_DEPENDENCIES], META: [_CALL_GRAPH]}
    )
    records = parsed_df.select(
        *HEADER_COLUMNS,
        dispatch_by_topic({REPO: _DEPENDENCIES.each(_target_key_sql)}).alias("targets"),
        dispatch_by_topic({META: _call_graph_sql()}).alias("graph"),
    )
    releases = materialize(
        join_first_pairs(records).select(
            "sync_key",
            get_record_for_topic(REPO)["targets"].alias("targets"),
            get_record_for_topic(META)["graph"].alias("graph"),
        )
    )
    declared_dependency = explode(array_except("targets", array("sync_key"))).alias(
        "target_key"
    )
    return call_usage(
        releases.select("sync_key", "graph.*"),
        releases.select("sync_key", declared_dependency),
    )


def blocked_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find joined releases blocked by an unmatched direct or transitive dependency."""
    edges, states = _load_dependency_edges(spark, sf_dir)
    unmatched_df = states.filter("NOT join_done").selectExpr("sync_key AS node")
    return (
        DependencyGraph(edges)
        .nearest(unmatched_df)
        .toDF("sync_key", "hops", "blocker_key")
    )


def missing_release_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank unmatched releases by number of joined dependents, to prioritize reprocessing."""
    edges, states = _load_dependency_edges(spark, sf_dir)
    unmatched_df = states.filter("NOT join_done").select(
        col("sync_key").alias("node"),
        other_topic("stored.topic", RELEASE_SYNC_OPTIONS.topics).alias("missing_topic"),
    )
    counts = (
        DependencyGraph(edges)
        .dependent_counts(unmatched_df.select("node"))
        .join(unmatched_df, "node")
    )
    ranked_df = with_row_number(
        counts.withColumn("most_first", -col("all_dependents")),
        ["most_first", "node"],
        "rank_no",
    )
    return ranked_df.selectExpr(
        "node AS sync_key",
        "missing_topic",
        "direct_dependents",
        "all_dependents",
        "rank_no",
    )


def release_processing_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topologically sort joined releases into waves; the wave is null if blocked by a cycle."""
    edges, states = _load_dependency_edges(spark, sf_dir)
    joined_keys = states.filter("join_done").select("sync_key")
    joined_edges = salted_join(
        materialize(edges), joined_keys.toDF("dependency"), "dependency", "semi"
    )
    waves = DependencyGraph(joined_edges).waves(joined_keys.toDF("node"))
    return waves.toDF("sync_key", "joined_dependencies", "wave")


def _load_paired_details(
    spark: SparkSession, sf_dir: str, topic: str, part: JsonAccessor, details: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``details`` from each joined release's ``topic`` record, and the state of all keys.

    ``details`` is a SQL expression that reads fields under ``part`` of the message.
    """
    parsed_df = read_release_records(spark, sf_dir, parts={topic: [part]})
    records = materialize(
        parsed_df.select(
            *HEADER_COLUMNS, dispatch_by_topic({topic: details}).alias("details")
        )
    )
    details_col = get_record_for_topic(topic)["details"].alias("details")
    return get_joined_pairs(with_decisions(records, stored=True)).select(
        "sync_key", details_col
    ), aggregate_key_states(records)


def _load_dependency_edges(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    targets_sql = _DEPENDENCIES.each(_target_key_sql)
    joined_df, states = _load_paired_details(
        spark, sf_dir, REPO, _DEPENDENCIES, targets_sql
    )
    return (
        joined_df.selectExpr("sync_key AS dependent", "explode(details) AS dependency"),
        states,
    )


def _call_graph_sql() -> str:
    count_field = _CALL_GRAPH.at("numInternalNodes")
    internal_count_sql = f"IF({count_field.kind} = 'number', regexp_substr({count_field.text}, '^[0-9]+$'), NULL)"
    return f"""struct(
        {cast_scalars(cast_to_layout(_CALL_GRAPH.at("edges"), [[LONG]]), [[LONG]])} AS edges,
        {cast_scalars(cast_to_layout(_CALL_GRAPH.at("nodes"), [LONG]), [LONG])} AS nodes,
        CAST({internal_count_sql} AS DOUBLE) AS own_count)"""


def _target_key_sql(dependency: JsonAccessor) -> str:
    return build_key(map(dependency.at, _TARGET_PATHS))
