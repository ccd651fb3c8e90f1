"""Run a table of deployments over one capture, each with its own options, state and output."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pairgate.options import OptionError, SyncOptions
from pairgate.session import run_concurrently
from pairgate.sources.storage import child_path
from pairgate.sources.topics import TopicFolderSink
from pairgate.streaming.job import SyncJob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LaunchResult:
    """Joined messages for each deployment that ran, and the error for each rejected one."""

    joined: dict[str, DataFrame]
    refused: dict[str, str]


def launch_deployments(
    deployments: DataFrame, input_batches: Iterable[DataFrame], base_path: str
) -> LaunchResult:
    """Validate each deployment's options, then stream each input batch through the valid ones.

    ``deployments`` is a config table with one row per job, and is collected to the driver.
    Malformed records are quarantined, so one bad record cannot fail the jobs that consume it.
    """
    spark = deployments.sparkSession
    jobs, validation_errors = {}, {}
    for row in deployments.collect():
        settings = {**row.asDict(), "quarantine": True}
        name = settings.pop("job_name")
        try:
            if not name:
                raise OptionError("job_name is required")
            options = SyncOptions.parse(settings)
        except OptionError as error:
            log.warning("refused deployment %s: %s", name, error)
            validation_errors[name] = str(error)
        else:
            sink = TopicFolderSink(spark, child_path(base_path, "topics"), writer=name)
            jobs[name] = SyncJob(
                spark, options, sink, child_path(base_path, "state", f"job_{name}")
            )

    for records in input_batches:
        run_concurrently(spark, (partial(job.run, records) for job in jobs.values()))
    joined = {
        name: job.sink.read(job.options.joined_target).filter("NOT is_notice")
        for name, job in jobs.items()
    }
    return LaunchResult(joined, validation_errors)
