"""The input tables as Python objects, with timestamp columns read as epoch microseconds."""

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import cached_property
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.gate import JoinModel
from tests.model.json_text import MALFORMED, parse, text

REPO = "repo.out"
META = "meta.out"
LICENSE = "license.out"
OPPOSITE_TOPIC = {REPO: META, META: REPO}
JOINED_TOPIC = "hub.output.out"
DELAY_TOPIC = "hub.delay.out"

COORDINATES = ["groupId", "artifactId", "version"]
PATHS = {
    REPO: [f"input.input.{name}" for name in COORDINATES],
    META: [f"input.input.input.{name}" for name in COORDINATES],
    LICENSE: COORDINATES,
}

HOUR_MS = 3_600_000


@dataclass(frozen=True, eq=False)
class Record:
    id: int | None
    topic: str
    event_ms: int | None
    received_us: int = 0
    partition_no: int = 0
    offset: int = 0
    raw_key: bytes | None = None
    raw: bytes | None = None
    value: object = None
    fields: tuple[str, ...] = ()

    @property
    def key(self):
        return ":".join(self.fields)

    @property
    def received_ms(self):
        return self.received_us // 1000

    @property
    def size(self):
        return len(self.raw or b"")

    @property
    def fault(self):
        if parse(self.raw_key) is MALFORMED:
            return "malformed_key"
        return "malformed_value" if self.value is MALFORMED else None


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table_name):
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        target_fields = [
            field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
            for field in table.schema
        ]
        return [
            SimpleNamespace(**row)
            for row in table.cast(pa.schema(target_fields)).to_pylist()
        ]

    @cached_property
    def records(self):
        """All records in arrival order."""
        rows = sorted(
            self.rows("topic_records"), key=lambda row: (row.received_at, row.record_id)
        )
        return [
            Record(
                id=row.record_id,
                topic=row.topic,
                event_ms=row.event_ts // 1000,
                received_us=row.received_at,
                partition_no=row.partition_no,
                offset=row.record_offset,
                raw_key=row.record_key,
                raw=row.record_value,
                value=parse(row.record_value),
            )
            for row in rows
        ]

    def keyed(self, key_paths):
        """Return valid records from the topics in ``key_paths``, with join key fields extracted."""
        return [
            replace(
                record,
                fields=tuple(
                    text(record.value, path) for path in key_paths[record.topic]
                ),
            )
            for record in self.records
            if record.topic in key_paths and not record.fault
        ]

    @cached_property
    def sides(self):
        return self.keyed({topic: PATHS[topic] for topic in OPPOSITE_TOPIC})

    @cached_property
    def gate(self):
        """The reference model of the release job after replaying all records."""
        return JoinModel().replay(self.sides)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def epoch_ms_to_date(epoch_ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=epoch_ms // (24 * HOUR_MS))


def truncate_to_hour(epoch_ms):
    return epoch_ms - epoch_ms % HOUR_MS


def percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def mean(values):
    return sum(values) / len(values) if values else None
