"""Plugin message analysis: schema profiling, typed tables and stage latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pairgate.functions.keys import VALUE
from pairgate.operators import schemas
from pairgate.operators.percentiles import summarize_distribution
from pairgate.plans.releases import LAYOUTS, META, REPO, read_release_records
from pairgate.sources.storage import child_path, materialize, resolve_output_folder

# A message and its two nested messages each represent a stage. These fields describe a stage run.
_STAGE_PREFIXES = ("", "input.", "input.input.")
_RUN_FIELDS = ("plugin_name", "host", "consumed_at", "created_at", "input.created_at")


def message_schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each topic's schema from all its records, listing every JSON path and its types."""
    return schemas.profile_schema(read_release_records(spark, sf_dir))


def message_schema_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report violations of each topic's declared schema, by plugin version."""
    records = read_release_records(
        spark, sf_dir, parts=dict.fromkeys(LAYOUTS, [VALUE.root])
    )
    drift = schemas.detect_schema_drift(records, LAYOUTS, "plugin_version")
    return drift.withColumnRenamed("version", "plugin_version")


def repo_messages_typed(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the source-fetch messages as a typed, nested table and return its main fields."""
    return _write_typed_table(spark, sf_dir, REPO, output).selectExpr(
        "record_id",
        "input.input.groupId AS group_id",
        "input.input.artifactId AS artifact_id",
        "input.input.version AS version_text",
        "input.input.date AS released_s",
        "input.payload.projectName AS project_name",
        "input.payload.packagingType AS packaging",
        "array_size(input.payload.dependencyData.dependencies) AS dependency_count",
        "payload.repoUrl AS repo_url",
        "payload.repoType AS repo_type",
        "payload.repoPath AS repo_path",
        "host",
        "created_at AS created_s",
    )


def meta_messages_typed(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the call-graph messages as a typed, nested table and return its main fields."""
    return _write_typed_table(spark, sf_dir, META, output).selectExpr(
        "record_id",
        "input.input.input.groupId AS group_id",
        "input.input.input.artifactId AS artifact_id",
        "input.input.input.version AS version_text",
        "input.payload.link AS graph_link",
        "payload IS NOT NULL AS has_graph",
        "payload.product",
        "payload.index AS graph_index",
        "payload.numInternalNodes AS internal_nodes",
        "array_size(payload.nodes) AS node_count",
        "array_size(payload.edges) AS edge_count",
        "created_at AS created_s",
    )


def upstream_stage_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute queue and processing times per upstream plugin and host from the message stages.

    A stage is repeated in every downstream message, so identical runs are deduplicated.
    """
    stages_sql = ", ".join(map(_stage_run_sql, _STAGE_PREFIXES))
    fields = [
        VALUE.at(prefix + name) for prefix in _STAGE_PREFIXES for name in _RUN_FIELDS
    ]
    stage_runs = materialize(
        read_release_records(spark, sf_dir, parts={REPO: fields, META: fields})
        .selectExpr("sync_key", f"array({stages_sql}) AS stages")
        .selectExpr("sync_key", "inline_outer(stages)")
        .dropna(subset=["plugin_name", "consumed_at", "created_at"])
        .distinct()
        .selectExpr(
            "plugin_name",
            "host",
            "try_subtract(created_at, consumed_at) AS work_s",
            "CAST(consumed_at AS DECIMAL(20)) - caused_at AS queue_s",
        )
    )
    group_keys = ["plugin_name", "host"]
    queue_times = stage_runs.groupBy(*group_keys).agg(
        expr("try_divide(CAST(sum(queue_s) AS DOUBLE), count(queue_s)) AS mean_queue_s")
    )
    return (
        summarize_distribution(stage_runs, group_keys, "work_s", [95])
        .join(queue_times, group_keys)
        .selectExpr(
            *group_keys,
            "size AS runs",
            "mean AS mean_work_s",
            "p95 AS p95_work_s",
            "mean_queue_s",
        )
    )


def _stage_run_sql(stage: str) -> str:
    plugin, host, consumed_at, created_at, input_created_at = (
        VALUE.at(stage + name) for name in _RUN_FIELDS
    )
    return f"""struct(
        {plugin.string} AS plugin_name,
        {host.text} AS host,
        {consumed_at.long} AS consumed_at,
        {created_at.long} AS created_at,
        {input_created_at.long} AS caused_at)"""


def _write_typed_table(
    spark: SparkSession, sf_dir: str, topic: str, output: str | None
) -> DataFrame:
    path = child_path(resolve_output_folder(spark, output, "typed"), f"{topic}_typed")
    records = read_release_records(spark, sf_dir, [topic], {topic: [VALUE.root]})
    typed_messages = schemas.parse_typed_messages(records, LAYOUTS[topic])
    typed_messages.write.parquet(path)
    return spark.read.schema(typed_messages.schema).parquet(path)
