"""Rules as Spark columns.

A rule names a required ``eventCategory``, an optional required
``eventValue``, an optional score range ``[min_confidence, max_confidence)``
and the ``nextEvent`` it gives.  Matching is exact: case, white space and
Unicode count, nothing is trimmed, and a null event field matches nothing.

A :class:`RuleSet` compiles to one ``CASE WHEN`` column.  It is built once on
the driver and travels inside the query plan, so applying it is a narrow,
code-generated projection: no join, no shuffle, no Python per row.  When rules
overlap, the first listed rule wins; stored rule sets are validated so that
they never overlap (see :mod:`nextaction.operators.decision_table`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The next action of an event that no rule matches.
DEFAULT_OUTCOME = "DEFAULT_NEXT_ACTION"


def _sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Rule:
    """One rule: category, optional value, optional score range, outcome."""

    name: str
    category: str | None
    value: str | None
    min_confidence: int | None
    max_confidence: int | None
    outcome: str | None

    def condition(
        self,
        category: Column | str = "eventCategory",
        value: Column | str = "eventValue",
        confidence: Column | str = "confidence",
    ) -> Column:
        """Boolean column: true where this rule matches (never true on nulls)."""
        cat = F.col(category) if isinstance(category, str) else category
        val = F.col(value) if isinstance(value, str) else value
        conf = F.col(confidence) if isinstance(confidence, str) else confidence
        if self.category is None:
            return F.lit(False)
        cond = cat == F.lit(self.category)
        if self.value is not None:
            cond = cond & (val == F.lit(self.value))
        if self.min_confidence is not None:
            cond = cond & (conf >= F.lit(int(self.min_confidence)))
        if self.max_confidence is not None:
            cond = cond & (conf < F.lit(int(self.max_confidence)))
        return cond

    def condition_sql(self, category: str, value: str, confidence: str) -> str:
        """The same condition as Spark SQL text over the given expressions."""
        if self.category is None:
            return "false"
        parts = [f"{category} = {_sql_string(self.category)}"]
        if self.value is not None:
            parts.append(f"{value} = {_sql_string(self.value)}")
        if self.min_confidence is not None:
            parts.append(f"{confidence} >= {int(self.min_confidence)}")
        if self.max_confidence is not None:
            parts.append(f"{confidence} < {int(self.max_confidence)}")
        return " AND ".join(parts)


@dataclass(frozen=True)
class RuleSet:
    """An ordered, named collection of rules with a default outcome."""

    name: str
    rules: tuple[Rule, ...]
    default: str = DEFAULT_OUTCOME

    def __post_init__(self) -> None:
        object.__setattr__(self, "rules", tuple(self.rules))
        if len({r.name for r in self.rules}) != len(self.rules):
            raise ValueError(f"rule set {self.name!r} repeats a rule name")

    def outcome_column(
        self,
        category: Column | str = "eventCategory",
        value: Column | str = "eventValue",
        confidence: Column | str = "confidence",
    ) -> Column:
        """``CASE WHEN rule1 THEN outcome1 ... ELSE default END``; never null."""
        return self._case(category, value, confidence, lambda r: F.lit(r.outcome), F.lit(self.default))

    def rule_column(
        self,
        category: Column | str = "eventCategory",
        value: Column | str = "eventValue",
        confidence: Column | str = "confidence",
    ) -> Column:
        """Name of the first matching rule, or null."""
        return self._case(category, value, confidence, lambda r: F.lit(r.name), F.lit(None).cast("string"))

    def _case(self, category, value, confidence, pick, otherwise) -> Column:
        expr = None
        for rule in self.rules:
            cond = rule.condition(category, value, confidence)
            expr = F.when(cond, pick(rule)) if expr is None else expr.when(cond, pick(rule))
        return otherwise if expr is None else expr.otherwise(otherwise)

    def outcome_sql(self, category: str, value: str, confidence: str) -> str:
        """The outcome ``CASE`` as Spark SQL text (for SQL functions)."""
        branches = " ".join(
            f"WHEN {r.condition_sql(category, value, confidence)} THEN {_sql_string(r.outcome)}"
            for r in self.rules
        )
        default = _sql_string(self.default)
        return f"CASE {branches} ELSE {default} END" if branches else default

    def may_give(
        self, outcome: str, category: Column | str = "eventCategory", value: Column | str = "eventValue"
    ) -> Column:
        """True for every event that could get ``outcome``, judged by category and value alone.

        Needs no score, so a scan can apply it before anything is computed.  Events
        without a matching rule get the default, so for that every event qualifies.
        """
        if outcome == self.default:
            return F.lit(True)
        possible = F.lit(False)
        for rule in self.rules:
            if rule.outcome == outcome:
                possible = possible | Rule(rule.name, rule.category, rule.value, None, None, outcome).condition(category, value)
        return possible

    def outcomes(self) -> list[str]:
        """Every outcome the set can give, default included, without repeats."""
        seen: list[str] = []
        for out in [r.outcome for r in self.rules] + [self.default]:
            if out not in seen:
                seen.append(out)
        return seen

    @classmethod
    def of(cls, name: str, rules: Iterable[Rule], default: str = DEFAULT_OUTCOME) -> RuleSet:
        return cls(name, tuple(rules), default)


def apply_rules(
    df: DataFrame,
    ruleset: RuleSet,
    category: str = "eventCategory",
    value: str = "eventValue",
    confidence: str = "confidence",
    out: str = "nextEvent",
    rule_out: str | None = None,
) -> DataFrame:
    """Label every row with its next action; rows are never dropped or added."""
    result = df.withColumn(out, ruleset.outcome_column(category, value, confidence))
    if rule_out is not None:
        result = result.withColumn(rule_out, ruleset.rule_column(category, value, confidence))
    return result
