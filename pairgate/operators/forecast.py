"""Predict how long a key will wait to join, based on its first record.

A record's features are ``traits``, an array of short strings hashed into a sparse vector for a
linear model. Models are trained only on data available at a cutoff time and score the keys first
seen after it. Keys with identical features are aggregated into one weighted example, so training
cost barely grows with input size.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, log1p, struct

from pairgate.functions.times import floor_div
from pairgate.operators.decode import ARRIVAL_COLUMNS
from pairgate.operators.pairing import join_completion_arrival
from pairgate.sources.storage import materialize

NUM_FEATURES = 512
EXAMPLES_PER_TASK = 200_000

# Ridge penalty expressed as a key count: a feature seen in this many keys has its weight halved.
PRIOR_KEYS = 3.0

# Cap predictions below e**25 seconds so that they stay finite.
MAX_LOG_WAIT = 25.0


def summarize_keys(
    records: DataFrame, topics: tuple[str, str], details_col: str
) -> DataFrame:
    """Return each key's first record id and ``details_col``, first arrival time and join time."""
    keys = records.groupBy("sync_key").agg(
        F.min(struct(*ARRIVAL_COLUMNS, details_col)).alias("first"),
        join_completion_arrival(topics)["received_us"].alias("joined_us"),
        F.max("received_us").alias("last_us"),
    )
    return keys.selectExpr(
        "* EXCEPT (first)",
        "first.record_id AS first_record_id",
        "first.received_us AS opened_us",
        f"first.{details_col}",
    )


def predict_delay_risk(keys: DataFrame, cutoff_us: int, window_s: int) -> DataFrame:
    """Return each key's predicted ``risk`` of missing the window and its actual label, ``slow``.

    A label becomes available one window after the key is first seen. This applies both at the
    training cutoff and at the end of the data.
    """
    window_us = window_s * 1_000_000
    keys = materialize(keys).selectExpr(
        "*",
        f"opened_us + {window_us} AS known_us",
        "coalesce(joined_us > known_us, true) AS slow",
    )
    end_us = keys.agg(F.max("last_us")).scalar()
    test_keys = keys.filter(
        (col("opened_us") >= cutoff_us) & (col("known_us") <= end_us)
    )
    label = col("slow").cast("double").alias("label")
    examples = materialize(
        keys.filter(f"known_us < {cutoff_us}").groupBy("traits", label).count()
    )

    num_examples, num_train_keys, num_slow_keys = examples.selectExpr(
        "count(*)", "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
    ).first()
    if 0 < num_slow_keys < num_train_keys:
        estimator = LogisticRegression(maxIter=25, **_ridge_params(num_train_keys))
        test_keys = estimator.fit(
            _build_training_set(examples, num_examples)
        ).transform(_with_features(test_keys))
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((num_slow_keys + 1) / (num_train_keys + 2))
    return test_keys.select(
        "sync_key", "first_record_id", "slow", F.round(risk, 4).alias("risk")
    )


def predict_wait_time(keys: DataFrame, cutoff_us: int) -> DataFrame:
    """Return each key's ``predicted_s`` and actual ``wait_s``, fitting the model on a log scale."""
    wait_s = floor_div(expr("joined_us - opened_us"), 1_000_000)
    keys = materialize(keys).withColumn("wait_s", wait_s)
    test_keys = keys.filter(f"opened_us >= {cutoff_us}")
    # Average as decimals because a floating-point mean depends on row order.
    label = avg(log1p("wait_s").cast("decimal(8, 6)")).cast("double").alias("label")
    train_keys = keys.filter(f"joined_us < {cutoff_us}")
    examples = materialize(
        train_keys.groupBy("traits").agg(label, count("*").alias("count"))
    )

    num_examples, num_train_keys, min_label, max_label = examples.selectExpr(
        "count(*)", "sum(count)", "min(label)", "max(label)"
    ).first()
    if min_label != max_label:
        estimator = LinearRegression(solver="normal", **_ridge_params(num_train_keys))
        test_keys = estimator.fit(
            _build_training_set(examples, num_examples)
        ).transform(_with_features(test_keys))
    else:
        test_keys = test_keys.withColumn("prediction", lit(min_label or 0.0))
    return test_keys.selectExpr(
        "sync_key",
        "first_record_id",
        "wait_s",
        f"expm1(round(greatest(0D, least(prediction, {MAX_LOG_WAIT}D)), 3)) AS predicted_s",
    )


def _ridge_params(num_train_keys: int) -> dict[str, object]:
    return {
        "regParam": PRIOR_KEYS / num_train_keys,
        "standardization": False,
        "weightCol": "count",
    }


def _build_training_set(examples: DataFrame, num_examples: int) -> DataFrame:
    """Featurize the examples with deterministic partitioning and order for reproducible fits."""
    partitioned = examples.repartition(num_examples // EXAMPLES_PER_TASK + 1, "traits")
    return _with_features(partitioned.sortWithinPartitions("traits", "label"))


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=NUM_FEATURES, inputCol="traits", outputCol="features"
    ).transform(df)
