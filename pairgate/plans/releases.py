"""Topic names, join key paths, message schemas and sync job options for the release topics.

Plugins process a package release in parallel and each publishes to its own topic. Every message
nests its upstream message under ``input``, so a release's coordinates are at a different depth on
each topic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairgate.functions.layout import BOOLEAN, LONG, STRING, Layout
from pairgate.operators.balance import ensure_parallelism
from pairgate.operators.decode import HEADER_COLUMNS, Parts, keyed
from pairgate.operators.pairing import join_first_pairs
from pairgate.options import SyncOptions
from pairgate.sources.tables import read_table

REPO = "repo.out"
META = "meta.out"
LICENSE = "license.out"

COORDINATES = ("groupId", "artifactId", "version")

RELEASE_PATHS = {
    REPO: tuple(f"input.input.{name}" for name in COORDINATES),
    META: tuple(f"input.input.input.{name}" for name in COORDINATES),
    LICENSE: COORDINATES,
}

# JSON path of the release manifest in each topic's messages.
MANIFEST_PATHS = {REPO: "input.payload", META: "input.input.payload"}

RELEASE_SYNC_OPTIONS = SyncOptions(
    topic_one=REPO,
    topic_two=META,
    topic_one_keys=RELEASE_PATHS[REPO],
    topic_two_keys=RELEASE_PATHS[META],
    output_topic="output",
    window_time=3600,
    delay_topic="delay",
    enable_delay=True,
    quarantine=True,
)


def _stage_layout(input_layout: Layout, payload_layout: Layout) -> dict[str, Layout]:
    return {
        "input": input_layout,
        "plugin_version": STRING,
        "consumed_at": LONG,
        "payload": payload_layout,
        "host": STRING,
        "created_at": LONG,
        "plugin_name": STRING,
    }


# Declared message schemas. Dates and timestamps are in epoch seconds.
_REQUEST_LAYOUT = {
    "date": LONG,
    "groupId": STRING,
    "artifactId": STRING,
    "version": STRING,
}
_CONSTRAINT_LAYOUT = {
    "isUpperHardRequirement": BOOLEAN,
    "isLowerHardRequirement": BOOLEAN,
    "upperBound": STRING,
    "lowerBound": STRING,
}
_DEPENDENCY_LAYOUT = {
    "versionConstraints": [_CONSTRAINT_LAYOUT],
    "groupId": STRING,
    "scope": STRING,
    "classifier": STRING,
    "artifactId": STRING,
    "exclusions": STRING,
    "optional": BOOLEAN,
    "type": STRING,
}
_MANIFEST_LAYOUT = {
    "date": LONG,
    "repoUrl": STRING,
    "forge": STRING,
    "groupId": STRING,
    "sourcesUrl": STRING,
    "artifactId": STRING,
    "projectName": STRING,
    "version": STRING,
    "commitTag": STRING,
    "packagingType": STRING,
    "parentCoordinate": STRING,
    "dependencyData": {
        "dependencyManagement": {"dependencies": [_DEPENDENCY_LAYOUT]},
        "dependencies": [_DEPENDENCY_LAYOUT],
    },
}
_CHECKOUT_LAYOUT = {
    "repoUrl": STRING,
    "date": LONG,
    "repoType": STRING,
    "forge": STRING,
    "groupId": STRING,
    "sourcesUrl": STRING,
    "artifactId": STRING,
    "repoPath": STRING,
    "version": STRING,
    "commitTag": STRING,
}
_CALL_GRAPH_LAYOUT = {
    "product": STRING,
    "nodes": [LONG],
    "edges": [[LONG]],
    "index": LONG,
    "version": STRING,
    "numInternalNodes": LONG,
}
LAYOUTS = {
    REPO: _stage_layout(
        _stage_layout(_REQUEST_LAYOUT, _MANIFEST_LAYOUT), _CHECKOUT_LAYOUT
    ),
    META: _stage_layout(
        _stage_layout(
            _stage_layout(_REQUEST_LAYOUT, _MANIFEST_LAYOUT),
            {"link": STRING, "dir": STRING},
        ),
        _CALL_GRAPH_LAYOUT,
    ),
}


def read_topic_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw consumer records for all topics."""
    return read_table(spark, sf_dir, "topic_records")


def read_release_records(
    spark: SparkSession,
    sf_dir: str,
    topics: Sequence[str] = RELEASE_SYNC_OPTIONS.topics,
    parts: Parts | None = None,
) -> DataFrame:
    """Read the valid records from ``topics``, with their release keys and ``parts`` parsed."""
    key_paths = {topic: RELEASE_PATHS[topic] for topic in topics}
    return keyed(
        ensure_parallelism(read_topic_records(spark, sf_dir)), key_paths, parts
    )


def read_release_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header columns of both source records for each joined release."""
    return join_first_pairs(read_release_records(spark, sf_dir).select(*HEADER_COLUMNS))
