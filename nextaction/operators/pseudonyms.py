"""Releasing events with stable tokens in place of account numbers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.functions.messages import EVENT_FIELDS

#: Digits in an account number; a run of so many or more elsewhere could be one.
ACCOUNT_DIGITS = 13


def account_token(account: Column, secret: str) -> Column:
    """The keyed hash (HMAC-SHA-256) of an account number, written in letters only; null for null."""
    key = secret.encode() if len(secret.encode()) <= 64 else hashlib.sha256(secret.encode()).digest()
    inner, outer = (bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(F.lit(outer), F.unhex(F.sha2(F.concat(F.lit(inner), account.cast("binary")), 256))), 256)
    return F.translate(digest, "0123456789", "ghijklmnop")


def without_long_numbers(text: Column) -> Column:
    """``text`` with every digit of a run of ``ACCOUNT_DIGITS`` or more replaced by ``*``."""
    more = ACCOUNT_DIGITS - 1
    inside = "|".join(f"(?<=[0-9]{{{n}}})[0-9](?=[0-9]{{{more - n}}})" for n in range(ACCOUNT_DIGITS))
    return F.when(text.rlike(f"[0-9]{{{ACCOUNT_DIGITS}}}"), F.regexp_replace(text, inside, "*")).otherwise(text)


def pseudonymized(events: DataFrame, secret: str) -> DataFrame:
    """``events`` with ``account_token`` in place of the account number, and no other long number."""
    fields = {f: without_long_numbers(F.col(f)) for f in EVENT_FIELDS if f != "customerAccountNumber"}
    columns = [account_token(F.col(c), secret).alias("account_token") if c == "customerAccountNumber" else fields.get(c, F.col(c)).alias(c) for c in events.columns]
    return events.select(*columns)
