"""Synthetic card events, as a distributed table or as a rate-limited stream.

Every column is derived from the row number ``n`` and a seed through md5, so
values never depend on partitioning or task retries: a lost task recomputes
exactly the rows it had.  Let ``m(tag) = md5('<seed>:<tag>:<n>')`` and ``h(tag)``
be its first 15 hex digits as a number:

* account number: ``1000000000000 + h('account') mod 8000000000001`` (13 digits)
* event id: ``m('id')`` laid out as a version-4 UUID
* kind: one of the eleven feed kinds, ``h('kind') mod 11``, equally likely
* event date: ``start + n / rate`` seconds for a table, the source's
  timestamp for a stream, as local ISO-8601 text without zone; a whole
  second has no fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextaction.functions.messages import EVENT_FIELDS, event_json
from nextaction.operators.cards import EVENT_KINDS, kinds_array

ACCOUNT_BASE = 1_000_000_000_000
ACCOUNT_SPAN = 8_000_000_000_001
DEFAULT_RATE = 3


def _digest(seed: int, tag: str, n: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), n.cast("string")))


def _number(seed: int, tag: str, n: Column) -> Column:
    return F.conv(F.substring(_digest(seed, tag, n), 1, 15), 16, 10).cast("bigint")


def _uuid4(seed: int, n: Column) -> Column:
    d = _digest(seed, "id", n)
    return F.concat_ws(
        "-",
        F.substring(d, 1, 8),
        F.substring(d, 9, 4),
        F.concat(F.lit("4"), F.substring(d, 14, 3)),
        F.concat(F.lit("8"), F.substring(d, 18, 3)),
        F.substring(d, 21, 12),
    )


def _local_iso(ts: Column) -> Column:
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def event_columns(n: Column, ts: Column, seed: int) -> list[Column]:
    """The seven event fields for row number ``n`` at time ``ts``."""
    kind = F.element_at(
        kinds_array(EVENT_KINDS), (_number(seed, "kind", n) % F.lit(len(EVENT_KINDS)) + 1).cast("int")
    )
    return [
        (F.lit(ACCOUNT_BASE) + _number(seed, "account", n) % F.lit(ACCOUNT_SPAN))
        .cast("string")
        .alias("customerAccountNumber"),
        F.lit("EST").alias("customerGeo"),
        _uuid4(seed, n).alias("eventId"),
        _local_iso(ts).alias("eventDate"),
        kind.getField("eventCategory").alias("eventCategory"),
        kind.getField("eventValue").alias("eventValue"),
        kind.getField("eventSource").alias("eventSource"),
    ]


def generate_events(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    start: str = "2026-03-02 00:00:00",
    rate: float = DEFAULT_RATE,
    partitions: int | None = None,
) -> DataFrame:
    """A table of ``n`` synthetic events, one every ``1/rate`` seconds from ``start``."""
    if rate <= 0:
        raise ValueError("rate must be positive")
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    start_ts = F.lit(start).cast("timestamp_ntz")
    ts = start_ts + F.make_dt_interval(secs=F.col("id") / F.lit(float(rate)))
    return rows.select(*event_columns(F.col("id"), ts, seed))


def generate_stream(
    spark: SparkSession,
    rate: int = DEFAULT_RATE,
    seed: int = 0,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """An unbounded stream of synthetic events at ``rate`` events per second.

    With ``rows_per_batch`` the stream instead yields that many events per
    micro-batch whatever the clock (Spark's ``rate-micro-batch`` source),
    which makes bounded runs repeatable.
    """
    if rate < 1:
        raise ValueError("rate must be at least one event per second")
    if rows_per_batch:
        source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    else:
        source = spark.readStream.format("rate").option("rowsPerSecond", rate)
    ticks = source.load()
    wall = F.col("timestamp").cast("timestamp_ntz")
    return ticks.select(*event_columns(F.col("value"), wall, seed))


def events_to_messages(events: DataFrame) -> DataFrame:
    """Publishable messages: ``value`` is the JSON object of the seven fields, as bytes."""
    return events.select(event_json(EVENT_FIELDS).alias("value"))
