"""Estimates for capacity planning, and models that predict delays before alarms fire."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from pairgate.functions.json_values import JsonAccessor
from pairgate.functions.keys import VALUE, dispatch_by_topic
from pairgate.functions.times import utc_day
from pairgate.operators import forecast
from pairgate.operators.sketches import (
    KeyBloomFilter,
    build_daily_key_sketches,
    estimate_key_overlap,
)
from pairgate.plans.releases import (
    MANIFEST_PATHS,
    META,
    RELEASE_SYNC_OPTIONS,
    REPO,
    read_release_pairs,
    read_release_records,
)
from pairgate.sources.storage import child_path, resolve_output_folder
from pairgate.sources.tables import read_table

WAIT_PERCENTS = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

TRAINING_ENDS = dt.datetime(2024, 3, 9, tzinfo=dt.UTC)


def approx_key_overlap(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a key sketch per day and topic, then estimate key cardinality from the sketches."""
    path = child_path(resolve_output_folder(spark, output, "sketches"), "key_sketches")
    sketches = build_daily_key_sketches(read_release_records(spark, sf_dir))
    sketches.write.parquet(path)
    return estimate_key_overlap(
        spark.read.schema(sketches.schema).parquet(path), (REPO, META)
    ).selectExpr(
        "coalesce(CAST(day AS STRING), 'all') AS period_name",
        "records",
        "keys_one AS repo_keys",
        "keys_two AS meta_keys",
        "any_keys",
        "shared_keys",
    )


def approx_wait_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of how long a release waits for its second topic."""
    quantiles = [percent / 100 for percent in WAIT_PERCENTS]
    wait_ms = expr("second.event_ms - first.event_ms")
    return (
        read_release_pairs(spark, sf_dir)
        .groupBy(
            utc_day("second.event_ms").alias("joined_on"),
            col("second.topic").alias("awaited_topic"),
        )
        .agg(
            lit(list(WAIT_PERCENTS)).alias("pct"),
            count("*").alias("joins"),
            percentile_approx(wait_ms, quantiles, PERCENTILE_ACCURACY).alias("wait_ms"),
        )
        .selectExpr(
            "joined_on", "awaited_topic", "joins", "inline(arrays_zip(pct, wait_ms))"
        )
        .select("joined_on", "awaited_topic", "pct", "joins", "wait_ms")
    )


def approx_done_key_filter(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the joined keys, then test each incoming key for membership."""
    path = child_path(resolve_output_folder(spark, output, "filter"), "done_keys")
    joined_keys = (
        read_table(spark, sf_dir, "saved_state").filter("join_done").select("sync_key")
    )
    KeyBloomFilter.of(joined_keys).save(path)
    incoming_keys = (
        read_release_records(spark, sf_dir)
        .groupBy("sync_key")
        .agg(count("*").alias("records"))
    )
    return KeyBloomFilter.load(spark, path).test(incoming_keys, "maybe_done")


def delay_risk_model(
    spark: SparkSession, sf_dir: str, training_ends: dt.datetime = TRAINING_ENDS
) -> DataFrame:
    """Predict from a release's first message the risk that no match arrives within the window."""
    key_features = _load_key_features(spark, sf_dir)
    return forecast.predict_delay_risk(
        key_features, _to_epoch_micros(training_ends), RELEASE_SYNC_OPTIONS.window_time
    )


def wait_time_model(
    spark: SparkSession, sf_dir: str, training_ends: dt.datetime = TRAINING_ENDS
) -> DataFrame:
    """Predict from a release's first message how long it will wait for a match."""
    return forecast.predict_wait_time(
        _load_key_features(spark, sf_dir), _to_epoch_micros(training_ends)
    )


def _load_key_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    fields_by_topic = {
        topic: [
            VALUE.at(f"{manifest_path}.packagingType"),
            VALUE.at(f"{manifest_path}.repoUrl"),
            VALUE.at(f"{manifest_path}.dependencyData.dependencies"),
            VALUE.at("input.created_at"),
            VALUE.at("consumed_at"),
        ]
        for topic, manifest_path in MANIFEST_PATHS.items()
    }
    details_col = dispatch_by_topic(
        {topic: _details_sql(*fields) for topic, fields in fields_by_topic.items()}
    )
    records = read_release_records(spark, sf_dir, parts=fields_by_topic).withColumn(
        "details", details_col
    )
    key_summaries = forecast.summarize_keys(
        records, RELEASE_SYNC_OPTIONS.topics, "details"
    )

    # Prefix each feature with its topic, since different factors drive each plugin's latency.
    features_sql = f"""concat(
        array('first', 'packaging ' || details.packaging, 'hosted at ' || details.host),
        {_log2_features_sql("dependencies", "details.dependencies")},
        {_log2_features_sql("queued", "details.queued_s")})"""
    prefixed_features_sql = (
        f"transform({features_sql}, trait -> details.topic || ' ' || trait)"
    )
    return key_summaries.selectExpr(
        "* EXCEPT (details)", f"{prefixed_features_sql} AS traits"
    )


def _details_sql(
    packaging: JsonAccessor,
    url: JsonAccessor,
    dependencies: JsonAccessor,
    created_at: JsonAccessor,
    consumed_at: JsonAccessor,
) -> str:
    """Build SQL for the model inputs: topic, packaging, host, dependency count and queue time."""
    return f"""struct(
        topic,
        {packaging.text} AS packaging,
        substring_index({url.text}, '/', 3) AS host,
        {dependencies.size} AS dependencies,
        try_subtract({consumed_at.long}, {created_at.long}) AS queued_s)"""


def _log2_features_sql(name: str, value_sql: str) -> str:
    """Build SQL for cumulative log2 bucket features, so similar values share most features."""
    max_bucket_sql = f"CAST(log2(greatest({value_sql}, 0) + 1D) AS INT)"
    return (
        f"transform(sequence(0, {max_bucket_sql}), power -> concat('{name} ', power))"
    )


def _to_epoch_micros(value: dt.datetime) -> int:
    return round(value.timestamp() * 1_000_000)
