"""Join key construction and diagnostics for unmatched releases."""

from pyspark.sql import DataFrame, SparkSession

from pairgate.functions.keys import VALUE, dispatch_by_topic, build_key
from pairgate.functions.sql_text import literal
from pairgate.operators import key_audit
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import HEADER_COLUMNS, decode
from pairgate.operators.pairing import join_first_pairs, get_record_for_topic
from pairgate.plans.releases import (
    COORDINATES,
    MANIFEST_PATHS,
    META,
    RELEASE_PATHS,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_topic_records,
    read_release_records,
)

INSPECTED_PATHS = (
    "input.input.version",
    "input.input.input.version.",
    "input.payload.dependencyData.dependencies.0.optional",
    "payload",
    "created_at",
)


def nested_path_text(
    spark: SparkSession, sf_dir: str, paths: tuple[str, ...] = INSPECTED_PATHS
) -> DataFrame:
    """Extract each path's JSON type and text, as used in join keys, from every valid record."""
    fields = [VALUE.at(path) for path in paths]
    structs_sql = ", ".join(
        f"struct({literal(path)} AS path, {field.kind} AS kind, {field.text} AS path_text)"
        for path, field in zip(paths, fields)
    )
    valid_df = decode(
        ensure_parallelism(read_topic_records(spark, sf_dir)), fields
    ).filter("reason IS NULL")
    return valid_df.selectExpr(
        "record_id", f"array({structs_sql}) AS readings"
    ).selectExpr("record_id", "inline_outer(readings)")


def composite_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the join key and empty key field count for each record of the three plugin topics."""
    return read_release_records(spark, sf_dir, list(RELEASE_PATHS)).selectExpr(
        "record_id",
        "topic",
        "sync_key",
        "size(key_fields) - size(array_remove(key_fields, '')) AS empty_fields",
    )


def key_field_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the join key fields and report which data quality issues leave keys unmatched."""
    return key_audit.field_quality(
        read_release_records(spark, sf_dir), RELEASE_SYNC_OPTIONS.key_paths
    )


def key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find key collisions caused by a colon in a key field, and any resulting mismatched pairs."""
    collisions = key_audit.find_key_collisions(read_release_records(spark, sf_dir))
    return collisions.withColumnRenamed("field_lists", "triples")


def near_miss_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched keys that differ only in whitespace, Unicode normalization or case."""
    near_matches = key_audit.find_near_matches(
        read_release_records(spark, sf_dir), (REPO, META)
    )
    return near_matches.toDF("repo_key", "meta_key", "cause")


def payload_key_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find joined pairs where a payload's release coordinates do not match the join key."""
    payload_paths = {REPO: "payload", META: MANIFEST_PATHS[META]}
    fields_by_topic = {
        topic: [VALUE.at(f"{payload_path}.{name}") for name in COORDINATES]
        for topic, payload_path in payload_paths.items()
    }
    payload_key = dispatch_by_topic(
        {topic: build_key(fields) for topic, fields in fields_by_topic.items()}
    ).alias("names")
    return (
        join_first_pairs(
            read_release_records(spark, sf_dir, parts=fields_by_topic).select(
                *HEADER_COLUMNS, payload_key
            )
        )
        .select(
            "sync_key",
            get_record_for_topic(REPO)["names"].alias("repo_names"),
            get_record_for_topic(META)["names"].alias("meta_names"),
        )
        .filter("repo_names != sync_key OR meta_names != sync_key")
        .selectExpr("*", "repo_names = meta_names AS sides_agree")
    )
