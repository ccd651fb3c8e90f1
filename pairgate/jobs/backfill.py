"""Replay a full capture in one batch, advancing the watermark after every record."""

from functools import partial

from pyspark.sql import DataFrame

from pairgate.operators import alarms
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import (
    HEADER_COLUMNS,
    REJECTED_SCHEMA,
    get_accepted_records,
    get_rejected_records,
    filter_topics,
    triage_records,
)
from pairgate.operators.pairing import with_decisions, get_joined_pairs
from pairgate.operators.publish import route, with_pair_values, attach_payloads
from pairgate.options import SyncOptions
from pairgate.session import run_concurrently
from pairgate.sources.batch_tables import AppendTable
from pairgate.sources.storage import materialize
from pairgate.sources.topics import Sink

# A fixed run ID and batch number make the backfill idempotent: a rerun overwrites its own output.
_RUN_ID, _BATCH_NO = "backfill", 0


def backfill(
    records: DataFrame, options: SyncOptions, sink: Sink, quarantine_path: str
) -> None:
    """Publish all joined messages and delay notices produced by ``records``."""
    spark = records.sparkSession
    records = filter_topics(records, options.topics)
    triaged = materialize(
        triage_records(
            ensure_parallelism(records), options.key_paths, options.quarantine
        )
    )
    headers = get_accepted_records(triaged).select(*HEADER_COLUMNS)

    if options.enable_delay:
        timeline = materialize(alarms.build_timeline(headers, options, stored=True))
        pairs, notices = attach_payloads(
            get_joined_pairs(alarms.extract_decisions(timeline)),
            alarms.extract_notices(timeline, options),
            records,
        )
    else:
        pairs = with_pair_values(
            get_joined_pairs(with_decisions(headers, stored=True)), records
        )
        notices = None

    quarantine = AppendTable(spark, quarantine_path, REJECTED_SCHEMA)
    writes = [partial(quarantine.append, get_rejected_records(triaged), _BATCH_NO)]
    for topic, messages in route(pairs, notices, options).items():
        writes.append(partial(sink.publish, messages, topic, _RUN_ID, _BATCH_NO))
    run_concurrently(spark, writes)
