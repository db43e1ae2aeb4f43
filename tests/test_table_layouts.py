"""Streams read a table whole, whether it is one file or a folder of several."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextaction.functions.messages import parse_payload, payload_keys
from nextaction.plans import messages, streams
from tests.helpers import spark_rows


@pytest.fixture()
def many_files(spark, sf_small, scratch):
    for name in ("event_messages", "card_events"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{sf_small}/rule_sets.parquet").write.parquet(f"{scratch}/rule_sets.parquet")
    return scratch


@pytest.mark.parametrize(
    "job", [streams.stream_source_records, streams.decide_message_stream, streams.decide_landed_files_stream, streams.outcome_counts_by_hour]
)
def test_streams_read_every_file(spark, sf_small, many_files, job):
    rows = spark_rows(job(spark, many_files))
    assert rows and rows == spark_rows(job(spark, sf_small))


def test_stream_equals_batch_on_several_files(spark, many_files):
    batch = messages.decide_message_batch(spark, many_files).select("value")
    assert spark_rows(streams.decide_message_stream(spark, many_files)) == spark_rows(batch)


def test_only_exactly_one_object_is_a_payload(spark):
    # Payloads made up for the test.
    texts = ['{"eventId":"a"}', ' {"eventId":"a"} \n', '{"eventId":"a"} trailing', '{"eventId":"a"}{"eventId":"b"}', '{"eventId":"a"},{"eventId":"b"}', '{"eventId":"a"}]', "[]", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(parse_payload(F.col("text"))["eventId"], payload_keys(F.col("text"))).collect()
    assert [r[0] for r in rows] == ["a", "a"] + [None] * 6
    assert [r[1] for r in rows] == [["eventId"], ["eventId"]] + [None] * 6
