"""Command-line interface: ``python -m pairgate`` or ``spark-submit pairgate/__main__.py``."""

import argparse
import datetime as dt
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from pairgate.jobs.backfill import backfill
from pairgate.jobs.daily import merge_days
from pairgate.operators.offsets import split_at_commits
from pairgate.options import DELAY_POLICIES, WATERMARK_RULES, OptionError, SyncOptions
from pairgate.session import build_session
from pairgate.sources.kafka import Kafka
from pairgate.sources.storage import (
    child_path,
    resolve_output_folder,
    get_checkpoint_root,
)
from pairgate.sources.tables import (
    RECORD_SCHEMA,
    SCHEMAS,
    get_batch_bytes,
    stream_files,
    table_path,
)
from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming.job import SyncJob
from pairgate.streaming.replay import replay_in_order
from pairgate.streaming.runner import DEVELOPMENT, PRODUCTION

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one deployment. Invalid options are reported before Spark starts, with exit code 1."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options, arguments = parse_arguments(argv)
        log.info("starting with %s", options)
        run(
            build_session(options.consumer_group, arguments.parallelism),
            options,
            arguments,
        )
    except OptionError as error:
        print(f"pairgate: {error}", file=sys.stderr)
        return 1
    return 0


def parse_arguments(
    argv: Sequence[str] | None,
) -> tuple[SyncOptions, argparse.Namespace]:
    arguments = _build_parser().parse_args(argv)
    if arguments.mode == "stream" and not arguments.bounded:
        # Only an unbounded stream can expect a lagging partition to catch up.
        arguments.watermark_rule = arguments.watermark_rule or "slowest_partition"
    option_names = (field.name for field in fields(SyncOptions))
    options = SyncOptions.parse(
        {name: getattr(arguments, name) for name in option_names}
    )
    if not arguments.brokers and not (arguments.capture and arguments.topic_folder):
        raise OptionError(
            "brokers is required, unless capture and topic_folder are both given"
        )
    if not arguments.capture and arguments.mode != "stream":
        raise OptionError(f"capture is required for the {arguments.mode} mode")

    unsupported = {}
    if arguments.capture:
        unsupported |= dict.fromkeys(["starting_offsets", "max_records"], "a capture")
    if options.watermark_rule != "slowest_partition":
        unsupported["idle_seconds"] = f"the watermark rule {options.watermark_rule}"
    if arguments.mode == "backfill":
        unsupported |= dict.fromkeys(
            ["saved_state", "save_to", "watermark_rule"], "a backfill"
        )
    for name, reason in unsupported.items():
        if getattr(arguments, name) is not None:
            raise OptionError(f"{name} does not apply to {reason}")
    return options, arguments


def run(
    spark: SparkSession, options: SyncOptions, arguments: argparse.Namespace
) -> None:
    """Configure the source and sink from the arguments and run the selected job."""
    capture_path = arguments.capture
    offsets = arguments.starting_offsets or "earliest"
    sink = kafka = Kafka(arguments.brokers, offsets, arguments.max_records)
    if arguments.topic_folder:
        sink = TopicFolderSink(
            spark, arguments.topic_folder, f"{options.state_name}_{arguments.mode}"
        )
    checkpoint_root = get_checkpoint_root(spark) if arguments.production else None
    state_folder = resolve_output_folder(
        spark, arguments.state_folder or checkpoint_root, "trial"
    )

    def skip_committed(records: DataFrame) -> DataFrame:
        if not arguments.commits:
            return records
        commits_df = spark.read.schema(SCHEMAS["offset_commits"]).parquet(
            arguments.commits
        )
        return split_at_commits(records, commits_df, options.consumer_group)[1]

    def read_capture() -> DataFrame:
        return skip_committed(spark.read.schema(RECORD_SCHEMA).parquet(capture_path))

    if arguments.mode == "backfill":
        backfill(
            read_capture(),
            options,
            sink,
            child_path(state_folder, f"{options.state_name}_quarantine"),
        )
        return

    job_folder = (
        child_path(state_folder, "daily") if arguments.mode == "daily" else state_folder
    )
    job = SyncJob(
        spark, options, sink, job_folder, monitored=True, cache_input=not capture_path
    )
    if arguments.saved_state:
        job.adopt(
            spark.read.schema(SCHEMAS["saved_state"]).parquet(arguments.saved_state)
        )

    schedule = PRODUCTION if arguments.production else DEVELOPMENT
    schedule = replace(schedule, interval_ms=None) if arguments.bounded else schedule
    if arguments.mode == "daily":
        merge_days(job, read_capture(), before=dt.datetime.now(dt.UTC).date())
    elif not capture_path:
        job.run(skip_committed(kafka.stream(spark, options)), schedule)
    elif arguments.bounded:
        replay_folder = child_path(job.folder, "replay")
        for records in replay_in_order(
            spark,
            capture_path,
            RECORD_SCHEMA,
            "received_at",
            replay_folder,
            skip_committed,
        ):
            job.run(records, schedule)
    else:
        stream_df = stream_files(
            spark,
            capture_path,
            RECORD_SCHEMA,
            maxBytesPerTrigger=get_batch_bytes(spark),
        )
        job.run(skip_committed(stream_df), schedule)

    if arguments.save_to:
        job.export().write.parquet(table_path(arguments.save_to, "saved_state"))
        job.commits().write.parquet(table_path(arguments.save_to, "offset_commits"))


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise OptionError(message)


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "yes", "1", "false", "no", "0"):
        raise argparse.ArgumentTypeError(f"{text!r} is neither true nor false")
    return text.lower() in ("true", "yes", "1")


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="pairgate", description="Join two topics once per key.")

    add = parser.add_argument_group("what to join").add_argument
    add("--topic_one", help="first input topic")
    add("--topic_two", help="second input topic")
    add("--topic_one_keys", metavar="PATHS", help="its key fields, as in a.b,a.c")
    add("--topic_two_keys", metavar="PATHS", help="likewise for the second topic")
    add("-o", "--output_topic", help="joined messages go to <prefix>.<this>.out")
    add("--topic_prefix", help="first part of the output topics' names (default: hub)")
    add(
        "--quarantine",
        action="store_true",
        help="set malformed records aside instead of failing",
    )

    add = parser.add_argument_group("delay notices").add_argument
    add(
        "--enable_delay",
        type=_parse_bool,
        metavar="BOOLEAN",
        help="whether to raise notices",
    )
    add("--delay_topic", help="notices go to <prefix>.<this>.out")
    add("-w", "--window_time", type=int, metavar="SECONDS", help="wait before a notice")
    add(
        "--delay_policy",
        choices=DELAY_POLICIES,
        help="whether a replaced record keeps its alarm",
    )
    add(
        "--out_of_orderness",
        type=int,
        metavar="SECONDS",
        help="allowed disorder (default: 3600)",
    )
    add("--watermark_rule", choices=WATERMARK_RULES, help="what sets the watermark")
    add(
        "--idle_seconds",
        type=int,
        help="silence that makes a partition idle (default: 60)",
    )

    add = parser.add_argument_group("input and output").add_argument
    add(
        "-b",
        "--brokers",
        type=lambda text: text.split(","),
        help="Kafka brokers, as in a:1,b:2",
    )
    add(
        "--starting_offsets",
        metavar="JSON",
        help="where to begin on them (default: earliest)",
    )
    add(
        "--capture",
        metavar="PATH",
        help="read Parquet records from here, not from the brokers",
    )
    add(
        "--topic_folder",
        metavar="PATH",
        help="write topics as folders here, not to the brokers",
    )
    add(
        "--commits",
        metavar="PATH",
        help="skip what the job's group has committed in this table",
    )
    add("--saved_state", metavar="PATH", help="take over this state on the first start")
    add(
        "--save_to",
        metavar="PATH",
        help="save state and offsets here when a bounded run ends",
    )

    add = parser.add_argument_group("how to run").add_argument
    add("--mode", choices=("stream", "daily", "backfill"), default="stream")
    add(
        "-p",
        "--production",
        action="store_true",
        help="keep state and restart after failures",
    )
    add(
        "--state_folder",
        "--backendFolder",
        metavar="PATH",
        help="default: spark.checkpoint.dir",
    )
    add(
        "--bounded",
        action="store_true",
        help="stop once all records present are handled",
    )
    add(
        "--max_records",
        type=int,
        metavar="N",
        help="most broker records in one micro-batch",
    )
    add("--parallelism", type=int, metavar="N", help="number of shuffle partitions")
    return parser
