"""Schema profiling and schema drift detection for decoded messages.

``parse_typed_messages`` and ``detect_schema_drift`` need records fully decoded with ``VALUE.root``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline_outer, struct

from pairgate.functions.json_nodes import COUNTS_SCHEMA, count_nodes
from pairgate.functions.keys import VALUE, dispatch_by_topic
from pairgate.functions.layout import (
    Layout,
    cast_to_layout,
    cast_scalars,
    find_violations,
)
from pairgate.operators.decode import ARRIVAL_COLUMNS


def parse_typed_messages(records: DataFrame, layout: dict[str, Layout]) -> DataFrame:
    """Return the ``record_id`` and declared fields of each record whose value is a JSON object."""
    objects = records.filter(VALUE.root.is_object)
    parsed = objects.selectExpr(
        "record_id", f"{cast_to_layout(VALUE.root, layout)} AS message"
    )
    fields = (
        f"{cast_scalars(f'message.`{name}`', field_layout)} AS `{name}`"
        for name, field_layout in layout.items()
    )
    return parsed.selectExpr("record_id", *fields)


def detect_schema_drift(
    records: DataFrame, layouts: Mapping[str, Layout], version_path: str
) -> DataFrame:
    """Count each kind of schema violation per topic and producer ``version``, with its first record."""
    parsed_cols, violations = {}, {}
    for index, (topic, layout) in enumerate(layouts.items()):
        col_name = f"outline_{index}"
        parsed_cols[col_name] = dispatch_by_topic(
            {topic: cast_to_layout(VALUE.root, layout, elements=False)}
        )
        violations[topic] = find_violations(col_name, VALUE.root, layout)
    version = expr(VALUE.root.at(version_path).text).alias("version")
    return (
        records.withColumns(parsed_cols)
        .select(
            "topic",
            *ARRIVAL_COLUMNS,
            version,
            dispatch_by_topic(violations).alias("found"),
        )
        .select("*", inline_outer("found"))
        .filter("problem IS NOT NULL")
        .groupBy("topic", "version", "path", "problem")
        .agg(
            count("*").alias("records"),
            F.min(struct(*ARRIVAL_COLUMNS))["record_id"].alias("first_record_id"),
        )
    )


def profile_schema(records: DataFrame) -> DataFrame:
    """Count nodes and records for each observed topic, JSON path and value type."""
    return (
        records.filter("record_value IS NOT NULL")
        .selectExpr("topic", "CAST(record_value AS STRING)")
        .mapInArrow(count_nodes, COUNTS_SCHEMA)
        .groupBy("topic", "path", "kind")
        .agg(F.sum("nodes").alias("nodes"), F.sum("records").alias("records"))
    )
