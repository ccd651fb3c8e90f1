"""Generators for small input tables covering the edge cases their schemas allow.

All data is synthetic, including the deliberately corrupted messages and logs.
"""

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairgate.sources.tables import SCHEMAS
from tests.model.tables import (
    COORDINATES,
    DELAY_TOPIC,
    JOINED_TOPIC,
    LICENSE,
    META,
    OPPOSITE_TOPIC,
    REPO,
)

START_TIME = dt.datetime(2024, 3, 5, tzinfo=dt.UTC)

# Corrupted on purpose. Some would pass a lenient parser, or one that stops after the first value.
MALFORMED_JSON = [
    b"",
    b" ",
    b"plain text",
    b'{"input":{"input":{"groupId":"g"',
    b"{'input':1}",
    b'{"a":1} trailing',
    b'{"a":1}{"a":2}',
    b'{"a":1},{"a":2}',
    b'{"a":1}]',
    b'{"a":1}]}',
    b"1],[2",
    b'{}],"value":[{},{}',
    b'{"a":1,}',
    b'{"a":NaN}',
    b'{"a":01}',
    b'{"a":+1}',
    b'{"a":.5}',
    b"{a:1}",
    b'{"a":1/* note */}',
    b'{"a":"line\nbreak"}',
    b'{"a":"\\x41"}',
    b'{"a":"caf\xe9"}',
    b'{"a":"\xed\xa0\x80"}',
    b'\xef\xbb\xbf{"a":1}',
    b'{"input":{"input":{"groupId":tru,"artifactId":"a"}}}',
    b'{"input":{"input":{"groupId":"g\tg","artifactId":"a"}}}',
    '{"a":1}'.encode("utf-16-le"),
]
MINIMAL_JSON = [
    None,
    b"{}",
    b"null",
    b"7",
    b'"text"',
    b'""',
    b"[]",
    b"[{}]",
    b' {"input" : 5}\n',
]

EDGE_CASE_COORDINATES = [
    ("a:b", "c", "1"),
    ("a", "b:c", "1"),
    ("g", "seven", 7),
    ("g", "seven", "7"),
    ("g", "fraction", 1.0),
    ("g", "fraction", 1e10),
    ("g", "huge", 10**25),
    ("g", "huger", 10**45),
    ("g", None, True),
    ({"name": "g"}, ["a"], ""),
    ('qu"ote\\', "bra]ck [ets", "1\n\x1f"),
    ("compass \U0001f9ed", "\\uD83E", "￮"),
]
NEAR_MISSES = {
    REPO: ["lib ", "li\tb", "café", "STRASSE", "ΟΔΟΣ", "İz"],
    META: [" lib", "LIB", "café", "CAFÉ", "straße", "οδος"],
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``output_dir``; tables that are not passed are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        topic_records=_generate_topic_records(rng),
        published_records=_generate_published_records(rng),
        job_log_lines=_generate_log_lines(rng),
        saved_state=_generate_saved_state(rng),
        offset_commits=_generate_offset_commits(rng),
        sync_deployments=_generate_deployments(),
        events=_generate_events(rng),
        orders=[(key, _random_timestamp_or_none(rng)) for key in range(40)],
        lineitem=[
            (rng.choice([3, rng.randrange(50)]), _random_timestamp_or_none(rng))
            for _ in range(200)
        ],
    )


def _release_coordinates(index):
    return f"g{index % 4}", f"a{index // 3}", f"1.{index}"


def _random_timestamp(rng, steps=5 * 24 * 2):
    """Return a timestamp on a 30-minute grid with up to 1 ms of jitter, to test ties and boundaries."""
    jitter_us = rng.choice([0, 0, 0, 1, -1, 999, 1000, -1000])
    return START_TIME + dt.timedelta(
        minutes=30 * rng.randrange(1, steps), microseconds=jitter_us
    )


def _random_timestamp_or_none(rng):
    return None if rng.random() < 0.1 else _random_timestamp(rng, steps=6)


def _generate_dependencies(rng):
    def make_dependency():
        group, artifact, version = _release_coordinates(rng.randrange(130))
        constraints = [{"lowerBound": version}, {"lowerBound": "9"}]
        return {
            "groupId": group,
            "artifactId": artifact,
            "versionConstraints": rng.choice(
                [constraints] * 6 + [[], {"0": constraints[0]}]
            ),
            "scope": rng.choice(["test", "", None, 2.50]),
            "optional": rng.choice([True, False, "true", 1]),
            "exclusions": rng.choice(["", []]),
        }

    deps = [make_dependency() for _ in range(rng.randrange(4))]
    return rng.choice(
        [deps] * 6 + [deps * 2, [None, 5, [], *deps], "", {"0": make_dependency()}]
    )


def _generate_call_graph(rng):
    malformed_edges = [
        [1],
        [1, 2, 3],
        [1, None],
        [1, "2"],
        [1, 2.0],
        [1, 2**63],
        None,
        {"0": 1, "1": 2},
    ]
    edges = [[rng.randrange(3), rng.randrange(7)] for _ in range(6)] + rng.sample(
        malformed_edges, 2
    )
    graph = {
        "product": rng.choice(["p", 5]),
        "index": rng.choice([4, "4", 2**63, 4.0]),
        "nodes": rng.choice([[0, 1, 2, 3, 1], [None, "1", 2.0, 3, 4], "none", []]),
        "edges": rng.choice([edges, edges, edges, [], {}]),
        "numInternalNodes": rng.choice([2, 4, 99, -1, "2", 2.0, None]),
    }
    return rng.choice([graph, graph, graph, "", None, {}])


def _generate_message(rng, topic, coordinates):
    def make_envelope(upstream, payload, plugin):
        consumed_at = rng.randrange(100, 104)
        return {
            "input": upstream,
            "plugin_version": rng.choice(["1.0", "2.0", 2.0]),
            "consumed_at": rng.choice([consumed_at] * 5 + [str(consumed_at)]),
            "payload": payload,
            "host": rng.choice(["h1", "h2", None]),
            "created_at": consumed_at + rng.randrange(-1, 4),
            "plugin_name": rng.choice([plugin] * 9 + [3]),
        }

    input_coords = dict(zip(COORDINATES, coordinates))
    if topic == LICENSE:
        return input_coords
    payload_coords = rng.choice(
        [input_coords] * 8 + [dict(zip(COORDINATES, _release_coordinates(0))), {}]
    )
    manifest = {
        **payload_coords,
        "packagingType": rng.choice(["jar", "pom", "", 1]),
        "dependencyData": {"dependencies": _generate_dependencies(rng)},
    }
    reader_message = make_envelope(
        {**input_coords, "date": rng.choice([5, 6, -7, "8", None])}, manifest, "Reader"
    )
    if topic == REPO:
        return make_envelope(
            reader_message,
            {**payload_coords, "repoUrl": rng.choice(["u/v", None])},
            "Fetcher",
        )
    builder_message = make_envelope(
        reader_message, {"link": "l", "extra.field": [[0.5]]}, "Builder"
    )
    return make_envelope(builder_message, _generate_call_graph(rng), "Store")


def _encode_json(rng, value):
    styles = [{"separators": (",", ":")}, {"indent": 1}, {"ensure_ascii": False}]
    return json.dumps(value, **rng.choice(styles)).encode()


def _generate_topic_records(rng):
    topics = [REPO, REPO, META, META, LICENSE]
    specs = [
        (rng.choice(topics), _release_coordinates(rng.randrange(120)))
        for _ in range(600)
    ]
    specs += [(rng.choice(topics), coords) for coords in EDGE_CASE_COORDINATES * 5]
    specs += [
        (topic, ("near", name, "1"))
        for topic in OPPOSITE_TOPIC
        for name in NEAR_MISSES[topic]
    ]
    specs += [(rng.choice(topics), ("busy", "both", "1")) for _ in range(80)]
    messages = [
        (
            topic,
            _encode_json(rng, _generate_message(rng, topic, coords)),
            _random_timestamp(rng),
        )
        for topic, coords in specs
    ]
    messages += [
        (rng.choice(topics), raw, _random_timestamp(rng))
        for raw in MALFORMED_JSON * 2 + MINIMAL_JSON * 3
    ]
    duplicate_keys_json = (
        b'{"groupId":"g0","artifactId":"x","artifactId":"a0","version":"1.0"}'
    )
    messages += [
        (topic, duplicate_keys_json, _random_timestamp(rng))
        for topic in (LICENSE, "probe.out", "Repo.out")
    ]

    # Hot key: a third of the records belong to one release, which stays unmatched for 2.5 days.
    for received_at in (_random_timestamp(rng) for _ in range(len(messages) // 2)):
        topic = (
            REPO
            if received_at < START_TIME + dt.timedelta(hours=60)
            else rng.choice(topics)
        )
        messages.append(
            (
                topic,
                _encode_json(
                    rng, _generate_message(rng, topic, ("hot", "nightly", "0"))
                ),
                received_at,
            )
        )

    rows = []
    for index, (topic, raw, received_at) in enumerate(
        sorted(messages, key=lambda message: message[2])
    ):
        lateness = rng.choice([0] * 6 + [30, 60, 90, 600, -30]) * dt.timedelta(
            minutes=1
        )
        record_key = rng.choice(
            [b'{"groupId":"g"}', b' { "k" : 1.50 }', None] * 20 + MALFORMED_JSON[:3]
        )
        partition_offset = rng.randrange(3), index // 4 + 5
        rows.append(
            (
                topic,
                *partition_offset,
                received_at - lateness,
                received_at,
                record_key,
                raw,
            )
        )
        if rng.random() < 0.05:
            rows.append(
                (
                    *rows[-1][:4],
                    max(received_at, _random_timestamp(rng)),
                    record_key,
                    raw,
                )
            )
    pre_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 999_500, dt.UTC)
    rows.append(
        (
            REPO,
            7,
            0,
            pre_epoch,
            _random_timestamp(rng),
            None,
            b'{"input":{"input":{"version":0}}}',
        )
    )
    rows.append(
        (
            META,
            7,
            0,
            START_TIME,
            START_TIME - dt.timedelta(days=2),
            None,
            MALFORMED_JSON[2],
        )
    )
    rng.shuffle(rows)
    return [(record_id, *row) for record_id, row in enumerate(rows, -5)]


def _generate_published_records(rng):
    rows = []
    for offset in range(260):
        topic = rng.choice([JOINED_TOPIC] * 5 + [DELAY_TOPIC] * 4 + ["hub.other.out"])
        coordinates = _release_coordinates(rng.choice([0, rng.randrange(70)]))
        source_topic = rng.choice([REPO, META])
        value = {
            "key": ":".join(coordinates),
            source_topic: _generate_message(rng, source_topic, coordinates),
        }
        if topic == DELAY_TOPIC:
            value["error"] = f"Missing information from {OPPOSITE_TOPIC[source_topic]}"
        else:
            value[OPPOSITE_TOPIC[source_topic]] = _generate_message(
                rng, OPPOSITE_TOPIC[source_topic], coordinates
            )
        corruptions = [
            {"key": 5},
            {"key": "::"},
            {"error": 1.50},
            {REPO: None},
            {META: []},
            {"x": 1},
        ]
        value |= rng.choice([{}] * 12 + corruptions)
        if rng.random() < 0.1:
            del value[rng.choice(list(value))]
        raw = (
            _encode_json(rng, value)
            if rng.random() < 0.9
            else rng.choice(MALFORMED_JSON + MINIMAL_JSON)
        )
        row = topic, rng.randrange(2), offset, _random_timestamp(rng, steps=8), raw
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_log_lines(rng):
    rows = []
    for index in range(1, 400):
        keys = [":".join(_release_coordinates(rng.randrange(40)))] * 5 + [
            "NONE",
            "",
            "a] [b] [c",
            "[1.0, 2)\n",
        ]
        fields = [
            rng.choice(
                ["INCOMING", "DUPLICATE", "DUPLICATE-OVERRIDE", "JOIN"] + ["DELAY"] * 4
            ),
            rng.choice(keys),
            rng.choice([REPO, META, "BOTH", "NONE"]),
            f"{rng.choice([0, -5, 2**63 - 1] * 5 + [2**63])}i",
            rng.choice([-1, 0, 7, -2, 900] * 3 + [2**63, 1.5]),
            rng.choice(["NONE", "NONE", "JoinAlreadyDoneException"]),
        ]
        timestamp = f"{_random_timestamp(rng, steps=8):%Y-%m-%d %H:%M:%S,%f}"[:-3]
        line = f"[{timestamp}] [WARN ] [task (1/4)] [Gate] - " + " ".join(
            f"[{field}]" for field in fields
        )
        malformed_lines = [
            None,
            "",
            line[:-1],
            f"{line}\n",
            f" {line}",
            line.replace("-03-05", "-02-30"),
            line.replace("-05 0", "-05 3"),
            line.replace(":00,", ":60,"),
            line.replace("DELAY", "PAUSE"),
            line.replace("(1/4)", "[1/4]"),
        ]
        text = line if rng.random() < 0.8 else rng.choice(malformed_lines)
        rows += [(f"worker-{index % 2}.log", index // 2, text)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_saved_state(rng):
    alarm_ms = int(START_TIME.timestamp() * 1000)
    rows = [
        (":".join(_release_coordinates(n)), True, None, None, None, None, [alarm_ms])
        for n in range(1, 25)
    ]
    for index in range(25, 60):
        topic = rng.choice([REPO, META] * 4 + [LICENSE, None])
        value = rng.choice([json.dumps({"saved": index}, indent=1)] * 4 + [None])
        stored_at = rng.choice([str(alarm_ms), None, "soon"])
        alarms = rng.choice([None, [], [alarm_ms, alarm_ms, None], [alarm_ms + index]])
        key = ":".join(_release_coordinates(index))
        rows.append(
            (
                key,
                False,
                topic,
                value,
                _random_timestamp_or_none(rng),
                stored_at,
                alarms,
            )
        )
    return rows


def _generate_offset_commits(rng):
    topics_by_group = {
        "hub.repo.out.meta.out.sync": [REPO, META],
        "audit": [LICENSE, REPO, "gone.out"],
    }
    commits = [
        (
            group,
            topic,
            partition_no,
            rng.choice([None, 90, 120, 150]),
            _random_timestamp(rng, steps=3),
        )
        for group, topics in topics_by_group.items()
        for topic in topics
        for partition_no in [0, 1, 5] * 4
    ]
    return [*commits, *commits[:5], ("idle", REPO, 0, None, START_TIME)]


def _generate_deployments():
    nested_paths = "input.input.groupId,input.input.artifactId."
    flat_paths = "groupId,artifactId"
    array_path = "input.payload.dependencyData.dependencies.0.artifactId"
    edge_case_paths = "input, host,Host,HOST,", "a'b,`,input..x,0,${x}"
    return [
        (
            "plain",
            REPO,
            LICENSE,
            nested_paths,
            flat_paths,
            "terms",
            None,
            0,
            "late",
            True,
        ),
        (
            "../odd name",
            LICENSE,
            REPO,
            "artifactId",
            array_path,
            "same",
            "",
            -5,
            "same",
            True,
        ),
        ("odd", REPO, META, *edge_case_paths, "o", "p", 9, "d", False),
        ("", REPO, LICENSE, nested_paths, flat_paths, "o", "p", 1, "d", False),
        ("no records", "x", "y", "k", "k", "terms", None, 2**62, "late", True),
        (
            "same topics",
            REPO,
            REPO,
            nested_paths,
            nested_paths,
            "o",
            "p",
            1,
            "d",
            False,
        ),
        ("no paths", REPO, META, "", nested_paths, "o", "p", 1, "d", False),
        ("no switch", REPO, META, nested_paths, nested_paths, "o", "p", 1, "d", None),
    ]


def _generate_events(rng):
    props = ['{"k": 1}', '{"k":"1"}', '{"k":1.50}', '{"k":null}', '{"k":[1]}']
    props += ['{"k":1} x', "", None]
    event_types = ["click", "click", "purchase", "purchase", "Click", "view", None]
    rows = [
        (
            rng.randrange(60),
            _random_timestamp_or_none(rng),
            user_id,
            rng.choice(event_types),
            rng.choice(props),
        )
        for user_id in [None, -1, 1, 2, 3] * 60
    ]
    return rows + rows[:30]
