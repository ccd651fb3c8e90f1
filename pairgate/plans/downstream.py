"""Downstream consumers and data quality checks for the output topics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pairgate.functions.keys import VALUE
from pairgate.functions.log_lines import parse_event_lines
from pairgate.functions.sql_text import columns
from pairgate.operators import published
from pairgate.operators.decode import filter_topics
from pairgate.operators.published import parse_keyed_messages
from pairgate.plans.releases import META, RELEASE_SYNC_OPTIONS, REPO
from pairgate.sources.batch_tables import UpsertTable, empty_dataframe
from pairgate.sources.storage import child_path, materialize, resolve_output_folder
from pairgate.sources.tables import SCHEMAS, read_table, stream_table, table_path
from pairgate.streaming.consumers import (
    FirstPerKeyTable,
    upsert_stream_to_table,
    aggregate_open_delays,
)
from pairgate.streaming.replay import replay_in_order
from pairgate.streaming.runner import run_stream

RELEASE_SCHEMA = "group_id STRING, artifact_id STRING, version_text STRING, released_s BIGINT, repo_url STRING"

# The first two fields of ``newest`` are the sort key for selecting an artifact's latest release.
CATALOG_SCHEMA = (
    "group_id STRING, artifact_id STRING, releases BIGINT, newest STRUCT<"
    "released_s: BIGINT, newest_key: STRING, version_text: STRING, repo_url: STRING>"
)


def published_joins_once(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once joined topic into a table with one row per release."""
    folder = resolve_output_folder(spark, output, "joins")
    repo_message = VALUE.field(REPO)
    meta_message = VALUE.field(META)
    releases = FirstPerKeyTable(
        spark, child_path(folder, "releases"), "record_value BINARY"
    )
    for stream in _replay_joined_topic(spark, sf_dir, folder):
        messages = parse_keyed_messages(
            stream, [RELEASE_SYNC_OPTIONS.joined_target], [repo_message, meta_message]
        )
        complete_df = messages.filter(
            f"{repo_message.exists} AND {meta_message.exists}"
        )
        run_stream(
            releases.project(complete_df),
            releases.append,
            child_path(folder, "checkpoint"),
        )
    return releases.table.read().selectExpr(
        "sync_key",
        "partition_no",
        "record_offset",
        "unix_millis(published_at) AS published_ms",
        "CAST(octet_length(record_value) AS BIGINT) AS value_bytes",
    )


def release_catalog_upsert(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert joined messages into a catalog of each artifact's latest joined release."""
    folder = resolve_output_folder(spark, output, "catalog")
    key_columns = ["group_id", "artifact_id"]
    releases = FirstPerKeyTable(spark, child_path(folder, "releases"), RELEASE_SCHEMA)
    catalog = UpsertTable(
        spark, child_path(folder, "catalog"), CATALOG_SCHEMA, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        releases.append(batch_df, batch_no)
        updates = releases.table.batch(batch_no).selectExpr(
            *key_columns,
            "1L AS releases",
            "struct(released_s, sync_key AS newest_key, version_text, repo_url) AS newest",
        )
        agg_exprs = F.sum("releases").alias("releases"), F.max("newest").alias("newest")
        catalog.accumulate(updates, batch_no, *agg_exprs)

    for stream in _replay_joined_topic(spark, sf_dir, folder):
        run_stream(
            releases.project(_extract_release_details(stream)),
            upsert_batch,
            child_path(folder, "checkpoint"),
        )
    latest_fields = ("newest_key", "version_text", "released_s", "repo_url")
    return catalog.read().select(
        *key_columns, "releases", *(f"newest.{name}" for name in latest_fields)
    )


def open_delays_stream(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Stream both output topics into a table of delayed releases, closing each when it joins."""
    delays = aggregate_open_delays(
        stream_table(spark, sf_dir, "published_records"), RELEASE_SYNC_OPTIONS
    )
    return upsert_stream_to_table(
        delays, ["sync_key"], resolve_output_folder(spark, output, "delays")
    )


def published_message_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find published messages that violate the schema expected by downstream plugins."""
    return published.find_invalid_messages(
        read_table(spark, sf_dir, "published_records"), RELEASE_SYNC_OPTIONS
    )


def state_output_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile saved state with published output after a crash.

    Reports joins that were lost, would be republished, or were published with different content.
    """
    messages = read_table(spark, sf_dir, "published_records")
    return published.reconcile_state(
        messages, read_table(spark, sf_dir, "saved_state"), RELEASE_SYNC_OPTIONS
    )


def sync_state_from_outputs(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild job state from the output topics when both the checkpoint and the input are lost.

    Writes invalid messages to ``<output>/quarantine`` and a snapshot usable as initial job state
    to ``<output>/saved_state.parquet``. Unmatched keys without a delay notice cannot be recovered.
    """
    folder = resolve_output_folder(spark, output, "state")
    messages = read_table(spark, sf_dir, "published_records")
    retained_value = expr("IF(is_notice OR problem IS NOT NULL, record_value, NULL)")
    validated_df = materialize(
        published.validate_messages(messages, RELEASE_SYNC_OPTIONS)
        .withColumn("record_value", retained_value)
        .select(*messages.columns, "sync_key", "is_notice", "has_one", "problem")
    )
    invalid_df = validated_df.filter("problem IS NOT NULL").select(
        *messages.columns, "problem"
    )
    invalid_df.distinct().write.parquet(child_path(folder, "quarantine"))

    state = materialize(
        published.rebuild_state_from_messages(validated_df, RELEASE_SYNC_OPTIONS)
    )
    empty_state = empty_dataframe(spark, SCHEMAS["saved_state"])
    snapshot = empty_state.unionByName(state, allowMissingColumns=True).select(
        *empty_state.columns
    )
    snapshot.write.parquet(table_path(folder, "saved_state"))
    return state


def lost_delay_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delay notices that were logged but never reached the delay topic."""
    events = parse_event_lines(read_table(spark, sf_dir, "job_log_lines"))
    messages = read_table(spark, sf_dir, "published_records")
    return published.find_lost_notices(events, messages, RELEASE_SYNC_OPTIONS)


def _replay_joined_topic(
    spark: SparkSession, sf_dir: str, folder: str
) -> Iterator[DataFrame]:
    """Replay the joined topic in publish order, yielding one stream per delivery."""
    return replay_in_order(
        spark,
        table_path(sf_dir, "published_records"),
        SCHEMAS["published_records"],
        "published_at",
        child_path(folder, "replay"),
        lambda messages: filter_topics(messages, [RELEASE_SYNC_OPTIONS.joined_target]),
    )


def _extract_release_details(messages: DataFrame) -> DataFrame:
    """Filter to keyed messages containing a source-fetch message and extract its release fields."""
    repo_message = VALUE.field(REPO)
    request = repo_message.at("input.input")
    release_columns = columns(
        group_id=request.at("groupId").text,
        artifact_id=request.at("artifactId").text,
        version_text=request.at("version").text,
        released_s=request.at("date").long,
        repo_url=repo_message.at("payload.repoUrl").text,
    )
    keyed_df = parse_keyed_messages(
        messages, [RELEASE_SYNC_OPTIONS.joined_target], [repo_message]
    )
    return keyed_df.filter(repo_message.is_object).select("*", *release_columns)
