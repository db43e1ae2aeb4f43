"""Expected-result SQL for DuckDB, stating what some jobs return.

Each ``.sql`` file beside this module runs over the tables registered as views
under their own names (``card_events``, ``rule_sets``, ``events``, ...).  They
are an independent statement of the expected result, used to test the Spark
jobs; they are not used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def card_decisions_with_outcome(outcome: str) -> str:
    """Card events the shipped rules give ``outcome``, as in ``card_event_decisions``."""
    if "'" in outcome:
        raise ValueError("outcome must not contain quotes")
    return f"SELECT * FROM ({load_sql('card_event_decisions')}) d WHERE nextEvent = '{outcome}'"


def message_sql(name: str) -> str:
    """``<name>.sql`` over the shared message CTEs (``parsed``, ``scored``, ``decided``).

    A body that starts with a comma continues the CTE list before its SELECT.
    """
    base = load_sql("message_decisions_base").rstrip()
    body = "\n".join(line for line in load_sql(name).splitlines() if not line.startswith("--"))
    return f"{base}\n{body.lstrip()}"
