"""Confidence scores: an integer from 0 to 100 that some rules read.

The default score is a seeded hash of the event id, so a replayed or retried
event always gets the same score and therefore the same decision, whatever the
partitioning or the number of reruns.  ``mode="random"`` draws a fresh uniform
score per row instead, as a service without replay guarantees would.

Either way the score must become a column *before* any rule reads it: rules
read it several times, and one draw has to serve them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores are uniform over 0..100 inclusive.
SCORE_BUCKETS = 101
DEFAULT_SEED = 42


def hash_confidence(event_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Score = first 8 hex digits of md5('<seed>:' || eventId), unsigned, mod 101.

    A null id is scored as the empty string, so every event gets a score.
    """
    ident = F.col(event_id) if isinstance(event_id, str) else event_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(ident, F.lit(""))))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (prefix % F.lit(SCORE_BUCKETS)).cast("int")


def random_confidence(seed: int | None = None) -> Column:
    """A uniform draw from 0..100 for each row (not repeatable across reruns)."""
    draw = F.rand(seed) if seed is not None else F.rand()
    return F.floor(draw * SCORE_BUCKETS).cast("int")


def with_confidence(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    mode: str = "hash",
    id_col: str = "eventId",
    out: str = "confidence",
) -> DataFrame:
    """Add the score as its own column, computed once per row."""
    if mode == "hash":
        score = hash_confidence(id_col, seed)
    elif mode == "random":
        score = random_confidence(None)
    else:
        raise ValueError(f"unknown scoring mode {mode!r}; use 'hash' or 'random'")
    return df.withColumn(out, score)


def hash_confidence_sql(id_expr: str, seed: int = DEFAULT_SEED) -> str:
    """The hash score as Spark SQL text, for SQL functions and views."""
    return (
        f"CAST(CAST(conv(substr(md5(concat('{int(seed)}:', coalesce({id_expr}, ''))),"
        f" 1, 8), 16, 10) AS BIGINT) % {SCORE_BUCKETS} AS INT)"
    )
