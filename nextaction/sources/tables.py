"""Declared schemas and readers for the card-activity tables.

Every table is read with its declared schema, never inferred, from
``<folder>/<name>.parquet``.  Parquet scans prune columns and push filters
down, so jobs only name the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nextaction.functions.messages import EVENT_FIELDS, MESSAGE_SCHEMA

CARD_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in EVENT_FIELDS]
    + [
        T.StructField("landed_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("eventId", T.StringType(), True),
        T.StructField("confidence", T.IntegerType(), True),
        T.StructField("scorer", T.StringType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

RULE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), True),
        T.StructField("ruleset", T.StringType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("min_confidence", T.IntegerType(), True),
        T.StructField("max_confidence", T.IntegerType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

SHARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)

SCHEMAS = {
    "event_messages": MESSAGE_SCHEMA,
    "card_events": CARD_EVENT_SCHEMA,
    "event_scores": SCORE_SCHEMA,
    "rule_sets": RULE_TABLE_SCHEMA,
    "events": SHARED_EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")


def card_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_events")


def event_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_scores")


def rule_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_sets")


def shared_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")
