"""A responses table keyed by event id, merged insert-only.

Each merge keeps, for every event id in the batch, its earliest row (by broker
time, then topic, partition and offset) and appends only ids the table does
not hold yet.  Merging the same batch again, or the input in several batches
in time order, therefore leaves the same table as one merge of everything:
retries and replays add nothing.

The table's files are divided by a hash of the event id, and a merge reads only the
divisions that its batch has ids in.

Appends go through Spark's file commit protocol, so a failed merge leaves no
partial output and can simply be run again.  One writer per table at a time.

Many merges leave many small files.  Compaction writes all rows anew into a folder of its
own inside the table, and readers use the newest such folder that was finished.  Until
then they see the old files, which compaction leaves in place: nothing is lost if it
fails, and queries that began before it can end.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextaction.operators.deliveries import earliest_response_per_event
from nextaction.session import numbered_folders

RESPONSE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("eventId", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("nextEvent", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


#: Divisions of a table; those already written depend on this number.
BUCKETS = 16


#: Compacted rows lie in folders of this name and a number.
_COMPACTED = "_compacted-"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the files that now make up the table at ``path``."""
    finished = [number for number, done in numbered_folders(spark, path, _COMPACTED).items() if done]
    return f"{path}/{_COMPACTED}{max(finished)}" if finished else path


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*RESPONSE_TABLE_SCHEMA, T.StructField("bucket", T.IntegerType(), True)])
    try:
        return spark.read.schema(schema).parquet(current_folder(spark, path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The responses table, or an empty one when nothing was merged yet."""
    return _stored(spark, path).drop("bucket")


def merge_responses(decided: DataFrame, path: str) -> None:
    """Insert the earliest response of every event id not yet in the table."""
    bucket = F.pmod(F.xxhash64("eventId"), F.lit(BUCKETS)).cast("int").alias("bucket")
    firsts = earliest_response_per_event(decided).select(*RESPONSE_TABLE_SCHEMA.fieldNames(), bucket).persist()
    try:
        touched = [r.bucket for r in firsts.select("bucket").distinct().collect()]
        present = _stored(decided.sparkSession, path).where(F.col("bucket").isin(touched)).select("eventId")
        fresh = firsts.join(present, "eventId", "left_anti")
        # Rebalancing gives each division few files, and splits divisions that are large.
        fresh.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").mode("append").parquet(
            current_folder(decided.sparkSession, path)
        )
    finally:
        firsts.unpersist()


def compact_responses(spark: SparkSession, path: str) -> None:
    """Write the table's rows anew in few files, at least one per division, each id once."""
    rows = _stored(spark, path).dropDuplicates(["eventId"])
    number = max(numbered_folders(spark, path, _COMPACTED), default=0) + 1
    rows.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{path}/{_COMPACTED}{number}")


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """The responses table with each row's division (``bucket``) and ``file``."""
    return _stored(spark, path).select(*RESPONSE_TABLE_SCHEMA.fieldNames(), "bucket", F.col("_metadata.file_path").alias("file"))
