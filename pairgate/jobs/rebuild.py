"""Rebuild a job's state from its input records without republishing any messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairgate.functions.json_text import minify_json
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import HEADER_COLUMNS, keyed, filter_topics
from pairgate.operators.lookup import semi_join
from pairgate.operators.pairing import aggregate_key_states
from pairgate.operators.saved_state import to_saved_state, with_alarm_lists
from pairgate.options import SyncOptions
from pairgate.sources.storage import materialize


def rebuild_state(
    records: DataFrame, options: SyncOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the ``aggregate_key_states`` result for ``records`` and its saved-state equivalent."""
    records = filter_topics(records, options.topics)
    headers = materialize(
        keyed(ensure_parallelism(records), options.key_paths).select(*HEADER_COLUMNS)
    )
    states = materialize(aggregate_key_states(headers))

    pending = states.filter("NOT join_done").select("sync_key", "join_done", "stored.*")
    payloads = semi_join(
        records.select("record_id", "record_value"), pending.select("record_id")
    )
    keys = (
        pending.join(payloads.hint("merge"), "record_id")
        .select(*pending.columns, minify_json("record_value").alias("value"))
        .unionByName(states.filter("join_done").select("sync_key", "join_done"), True)
    )

    watermark = headers.agg(F.max("event_ms") - options.watermark_lag_ms).scalar()
    alarm_records = pending if options.delay_policy == "latest_only" else headers
    alarms = alarm_records.selectExpr(
        "sync_key", f"event_ms + {options.window_ms} AS alarm_ms"
    ).filter(lit(options.enable_delay) & (col("alarm_ms") > watermark))
    return states, to_saved_state(with_alarm_lists(keys, alarms))
