"""Erasing one customer from stored messages, landed events and supplied scores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.functions.messages import EVENT_FIELDS, MESSAGE_SCHEMA
from nextaction.operators.decide import parsed_messages


def _holds(column: str, account: str) -> Column:
    """Whether a text or binary column has the number in it; null has not."""
    return F.coalesce(F.contains(F.col(column), F.lit(account.encode()) if column in ("key", "value") else F.lit(account)), F.lit(False))


def marked_messages(messages: DataFrame, account: str) -> DataFrame:
    """All message columns, ``eventId``, and ``erased`` where the message names the account.

    It does when the digits stand anywhere in its key or payload, and also when only
    parsing brings them out, as with escaped characters.
    """
    columns = MESSAGE_SCHEMA.fieldNames()
    parsed = parsed_messages(messages, columns, ("eventId", "customerAccountNumber"))
    named = _holds("key", account) | _holds("value", account) | F.coalesce(F.col("customerAccountNumber") == account, F.lit(False))
    return parsed.select(*columns, "eventId", named.alias("erased"))


def marked_events(events: DataFrame, account: str) -> DataFrame:
    """Landed events with ``erased`` where any event field has the number in it."""
    named = F.lit(False)
    for field in EVENT_FIELDS:
        named = named | _holds(field, account)
    return events.withColumn("erased", named)


def remaining_scores(scores: DataFrame, *marked: DataFrame) -> DataFrame:
    """``scores`` without those whose event id only erased rows of the ``marked`` tables carry."""
    carried = reduce(DataFrame.union, [rows.select("eventId", "erased") for rows in marked])
    only_erased = carried.where("erased").select("eventId").distinct().join(carried.where("not erased"), "eventId", "left_anti")
    return scores.join(only_erased, "eventId", "left_anti").select(*scores.columns)
