"""Streaming jobs over the table folder, run as bounded (available-now) streams.

The folder of Parquet tables stands in for the topics: a file stream over one
table, whether a single file or a folder of any number of them, yields its rows.  Each job runs until the available input is drained, writes to a fresh
sink and checkpoint under the shared root, and returns a batch read of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextaction.functions.messages import MESSAGE_SCHEMA
from nextaction.plans.decisions import shipped_ruleset
from nextaction.session import new_work_dir
from nextaction.sources import tables
from nextaction.sources.streams import read_stream, run_to_end, write_stream
from nextaction.streaming import service
from nextaction.streaming.archive import read_archive, start_archive


def table_stream_path(folder: str, name: str) -> str:
    """The path that streams one table of a folder.

    A stream must be given a folder or a pattern.  This pattern matches the table
    alone, and a folder of that name with every file in it.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """The message table read as a stream, every record and column unchanged."""
    work = new_work_dir(spark, "stream-source")
    records = read_stream(spark, table_stream_path(folder, "event_messages"), "parquet", MESSAGE_SCHEMA)
    run_to_end(write_stream(records, f"{work}/sink", f"{work}/checkpoint", trigger="available_now"))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/sink")


def stream_sink_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's ``value`` appended to a sink, byte for byte."""
    work = new_work_dir(spark, "stream-sink")
    records = read_stream(spark, table_stream_path(folder, "event_messages"), "parquet", MESSAGE_SCHEMA)
    run_to_end(write_stream(records.select("value"), f"{work}/sink", f"{work}/checkpoint", trigger="available_now"))
    return spark.read.schema("value binary").parquet(f"{work}/sink")


def decide_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole service over the message table: one JSON response per message."""
    work = new_work_dir(spark, "decision-service")
    query = service.start_decision_service(
        spark,
        source=table_stream_path(folder, "event_messages"),
        sink=f"{work}/sink",
        checkpoint=f"{work}/checkpoint",
        ruleset=shipped_ruleset(spark, folder),
        trigger="available_now",
    )
    run_to_end(query)
    return spark.read.schema("value string").parquet(f"{work}/sink")


def decide_landed_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Card events landed as files, decided as they arrive: (landed_file, value)."""
    work = new_work_dir(spark, "landed-files")
    query = service.start_landed_files_service(
        spark,
        source=table_stream_path(folder, "card_events"),
        sink=f"{work}/sink",
        checkpoint=f"{work}/checkpoint",
        ruleset=shipped_ruleset(spark, folder),
        trigger="available_now",
    )
    run_to_end(query)
    return spark.read.schema("landed_file string, value string").parquet(f"{work}/sink")


def outcome_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming monitor: responses per next action per hour of broker time."""
    work = new_work_dir(spark, "hourly-monitor")
    query = service.start_hourly_monitor(
        spark,
        source=table_stream_path(folder, "event_messages"),
        sink=f"{work}/sink",
        checkpoint=f"{work}/checkpoint",
        ruleset=shipped_ruleset(spark, folder),
        trigger="available_now",
    )
    run_to_end(query)
    return service.read_hourly_counts(spark, f"{work}/sink")


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic's raw records in daily partitions, each record once."""
    work = new_work_dir(spark, "topic-archive")
    source = table_stream_path(folder, "event_messages")
    run_to_end(start_archive(spark, source, f"{work}/archive", f"{work}/checkpoint", trigger="available_now"))
    return read_archive(spark, f"{work}/archive")
