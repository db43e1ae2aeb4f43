"""Stream sources and sinks: a broker topic, or a folder standing in for it.

Sources are read with a declared schema, never inferred.  Sinks append and
record progress in a checkpoint folder the caller names, one per query, so a
stopped query resumes where it left off and a restarted one neither loses nor
repeats input (file sinks are exactly-once; a broker sink is at-least-once).

A broker source needs Spark's Kafka connector on the classpath
(``spark-sql-kafka-0-10``); folders need nothing extra.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextaction.functions.messages import MESSAGE_SCHEMA

BROKER_FORMAT = "kafka"


def read_stream(
    spark: SparkSession,
    path: str | None,
    fmt: str = "parquet",
    schema: StructType = MESSAGE_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """An unbounded stream of records from ``path`` (files) or from a broker.

    ``options`` pass straight to the source, e.g. ``pathGlobFilter`` or
    ``maxFilesPerTrigger`` for files, ``subscribe`` and
    ``kafka.bootstrap.servers`` for a broker (whose schema is fixed by Spark).
    """
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    if fmt != BROKER_FORMAT:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def read_records(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    schema: StructType = MESSAGE_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from a folder, or from the broker topic that ``source`` names.

    Broker options that choose topics themselves (``subscribePattern``, ``assign``)
    take the place of ``source``.
    """
    if fmt != BROKER_FORMAT:
        return read_stream(spark, source, fmt, schema, options)
    chosen = dict(options or {})
    if not chosen.keys() & {"subscribe", "subscribePattern", "assign"}:
        chosen["subscribe"] = source
    return read_stream(spark, None, fmt, schema, chosen)


def write_stream(
    df: DataFrame,
    sink: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start appending ``df`` to a sink, with progress in ``checkpoint``.

    ``trigger="available_now"`` processes what is available and stops (a
    bounded run); ``"continuous"`` runs micro-batches back to back until
    stopped; anything else is a processing-time interval such as ``"10
    seconds"``.
    """
    if not checkpoint:
        raise ValueError("a checkpoint folder is required")
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .options(**dict(options or {}))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    kwargs = trigger_options(trigger)
    if kwargs:
        writer = writer.trigger(**kwargs)
    return writer.start(sink) if sink is not None else writer.start()


def trigger_options(trigger: str) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger name."""
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "continuous":
        return {}
    return {"processingTime": trigger}


def write_records(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
) -> StreamingQuery:
    """Append rows to a folder, or publish their ``value`` to the broker topic that ``sink`` names."""
    if fmt != BROKER_FORMAT:
        return write_stream(df, sink, checkpoint, fmt, options, trigger)
    return write_stream(df, None, checkpoint, fmt, {"topic": sink, **dict(options or {})}, trigger)


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded query to finish; re-raise its failure if it failed."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    failure = query.exception()
    if failure is not None:
        raise failure
    return query
