"""Repair quarantined records so the job can reprocess them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pairgate.functions.json_text import is_json
from pairgate.sources.tables import RECORD_COLUMNS


def mended(quarantined: DataFrame) -> DataFrame:
    """Set malformed record keys to null and decode non-UTF-8 values as ISO-8859-1.

    A record whose value is still invalid JSON is left unchanged, so it is quarantined again with
    its original bytes.
    """
    value_sql = """IF(is_valid_utf8(STRING(record_value)), record_value,
        BINARY(decode(record_value, 'ISO-8859-1')))"""
    key_sql = f"IF(NOT mendable OR {is_json('record_key')}, record_key, NULL)"
    return (
        quarantined.withColumn("value", expr(value_sql))
        .withColumn("mendable", expr(f"value IS NULL OR {is_json('value')}"))
        .withColumn("record_key", expr(key_sql))
        .withColumn("record_value", expr("IF(mendable, value, record_value)"))
        .select(*RECORD_COLUMNS)
    )
