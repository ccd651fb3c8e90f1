"""Tests for the Kafka connection, using a fake data source that stores topics in files.

The host names are placeholders.
"""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import StreamingQuery

from pairgate.sources.kafka import Kafka, to_records
from pairgate.sources.tables import RECORD_COLUMNS
from pairgate.streaming.job import SyncJob
from pairgate.streaming.runner import DEVELOPMENT
from tests.helpers import NOON, SIMPLE_OPTIONS

KAFKA_SOURCE_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP"


def make_fake_kafka_source():
    """Return a directory-backed data source class with the Kafka connector's schema and options."""

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.log = Path(options["kafka.bootstrap.servers"], "log.json")
            self.topics = options["subscribe"].split(",")

        def initialOffset(self):
            return {"at": 0}

        def latestOffset(self):
            return {"at": len(json.loads(self.log.read_text()))}

        def partitions(self, start, end):
            return [InputPartition(range(start["at"], end["at"]))]

        def read(self, partition):
            for offset in partition.value:
                topic, value, hours = json.loads(self.log.read_text())[offset]
                if topic in self.topics:
                    yield None, value.encode(), topic, 0, offset, NOON + dt.timedelta(
                        hours=hours
                    )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.topic = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, iterator):
            with self.topic.open("ab") as topic_file:
                topic_file.writelines(value + b"\n" for (value,) in iterator)
            return WriterCommitMessage()

    class FileBroker(DataSource):
        def schema(self):
            return KAFKA_SOURCE_SCHEMA

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    return FileBroker


def test_job_reads_and_writes_through_connector(spark, tmp_path):
    spark.dataSource.register(make_fake_kafka_source())
    broker = Kafka([str(tmp_path)], connector="FileBroker")
    log = []
    batches = [
        [
            ("right", '{"of": {"id": 1}}', 0),
            ("other", "not JSON", 0),
            ("left", '{"id": 2}', 3),
        ],
        [("left", '{"id": "1"}', -9), ("left", '{"id": 1}', 0)],
    ]
    for batch in batches:
        log += batch
        (tmp_path / "log.json").write_text(json.dumps(log))
        job = SyncJob(spark, SIMPLE_OPTIONS, broker, str(tmp_path))
        job.run(
            broker.stream(spark, SIMPLE_OPTIONS),
            DEVELOPMENT,
            StreamingQuery.processAllAvailable,
        )

    assert [(tmp_path / topic).read_text() for topic in SIMPLE_OPTIONS.targets] == [
        '{"key":"1","right":{"of":{"id":1}},"left":{"id":"1"}}\n',
        '{"key":"1","error":"Missing information from left","right":{"of":{"id":1}}}\n',
    ]


def test_kafka_reader_and_writer_options():
    broker = Kafka(["one.invalid:9092", "two.invalid:9092"], max_records=500)
    assert broker.reader_options(SIMPLE_OPTIONS, tasks=8) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.group.id": "hub.left.right.sync",
        "kafka.max.partition.fetch.bytes": "50000000",
        "subscribe": "left,right",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "500",
    }
    options = broker.writer_options("hub.both.out")
    assert (options["topic"], options["kafka.max.request.size"]) == (
        "hub.both.out",
        "50000000",
    )


def test_polled_records_are_ordered_by_topic_partition_and_offset(spark):
    def make_polled_df(positions):
        rows = [(None, b"{}", *position, NOON) for position in positions]
        return to_records(
            spark.createDataFrame(rows, KAFKA_SOURCE_SCHEMA), SIMPLE_OPTIONS
        )

    positions = [("left", 0, 5), ("left", 0, 2**47), ("left", 9, 0), ("right", 0, 0)]
    records_df = make_polled_df(positions[::-1]).orderBy("received_at", "record_id")
    assert tuple(records_df.columns) == RECORD_COLUMNS
    assert (
        records_df.select("topic", "partition_no", "record_offset").collect()
        == positions
    )
    with pytest.raises(PySparkException, match="too large"):
        make_polled_df([("left", 0, 2**48)]).collect()
