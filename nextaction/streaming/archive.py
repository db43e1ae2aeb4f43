"""A long-term archive of a topic's raw records, in daily partitions, each record once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextaction.functions.messages import MESSAGE_SCHEMA, RECORD_COLUMNS
from nextaction.session import folder_exists
from nextaction.sources.streams import read_records, trigger_options

ARCHIVE_SCHEMA = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in MESSAGE_SCHEMA)}, day date"


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived records with the UTC ``day`` of their broker time; none before the first batch."""
    if not folder_exists(spark, archive):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def _add_records(archive: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        # Copies of a record have its broker time, so they can only be in the days of the batch.
        dated = batch.withColumn("day", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))).dropDuplicates([*RECORD_COLUMNS])
        days = [row.day for row in dated.select("day").distinct().collect()]
        known = read_archive(batch.sparkSession, archive).where(F.col("day").isin(days)).select(*RECORD_COLUMNS)
        fresh = dated.join(known, list(RECORD_COLUMNS), "left_anti").select(*dated.columns)
        fresh.hint("rebalance", F.col("day")).write.partitionBy("day").mode("append").parquet(archive)

    return add


def start_archive(
    spark: SparkSession,
    source: str,
    archive: str,
    checkpoint: str,
    source_options: Mapping[str, str] | None = None,
    trigger: str = "continuous",
    source_format: str = "parquet",
) -> StreamingQuery:
    """Archive records as they stream in; a record that is there already is not added again.

    That holds for copies in the same batch, in later ones and after a restart, and for a
    batch that is written again after a failure.  One writer per archive at a time.
    """
    records = read_records(spark, source, source_format, MESSAGE_SCHEMA, source_options)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_add_records(archive))
    kwargs = trigger_options(trigger)
    return (writer.trigger(**kwargs) if kwargs else writer).start()
