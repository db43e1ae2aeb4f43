"""Rule sets kept as data: validation, snapshots and the decision-table join.

A rule table has one row per rule: ``ruleset, rule, category, value,
min_confidence, max_confidence, outcome``.  ``value`` null means any value; the
minimum is inclusive, the maximum exclusive, null means unbounded.

Before a set is used it is validated (:func:`validate_rule_table`); a set with
problems is refused, so no event can match two rules.  A job takes one
snapshot of the set when it starts (:func:`load_ruleset`), so a rule change
takes effect at the next start and never half-way through a run.  Snapshots are
tables, checked and applied by Spark in the same way whatever their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextaction.operators.rules import DEFAULT_OUTCOME, Rule, RuleSet
from nextaction.session import new_work_dir

RULE_COLUMNS = ("rule", "category", "value", "min_confidence", "max_confidence", "outcome")

#: Problem codes, one per kind of defect.
PROBLEMS = ("no_category", "no_outcome", "empty_range", "not_canonical", "overlap")

#: Score ranges are compared as [min or LOWEST, max or HIGHEST_EXCLUSIVE).
LOWEST_SCORE = 0
HIGHEST_EXCLUSIVE = 101


class RuleSetError(ValueError):
    """A rule set that must not be used: unknown or invalid."""


def _lo(prefix: str = "") -> Column:
    return F.coalesce(F.col(f"{prefix}min_confidence"), F.lit(LOWEST_SCORE))


def _hi(prefix: str = "") -> Column:
    return F.coalesce(F.col(f"{prefix}max_confidence"), F.lit(HIGHEST_EXCLUSIVE))


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Every stored rule once, however often its row is repeated; rows with other ids are other rules."""
    number = F.col("rule_id") if "rule_id" in rules.columns else F.lit(None).cast("long")
    return rules.select("ruleset", *RULE_COLUMNS, number.alias("rule_id")).distinct()


def validate_rule_table(rules: DataFrame) -> DataFrame:
    """One row per problem: ``ruleset, rule, problem, other_rule``.

    Single-rule problems are column checks.  Overlaps pair rules of one set
    and one category whose values are equal or either is null, and whose score
    ranges share an integer.  Pairs are found with equi-joins on
    (ruleset, category, value) and, for value-less rules, on
    (ruleset, category); rule tables are small policy tables, so these joins
    stay tiny and plan as broadcast joins.  Rules that share a name are still
    two rules; a row that is merely repeated is one.
    """
    base = distinct_rules(rules)
    single = base.select(
        "ruleset",
        "rule",
        F.array_compact(
            F.array(
                F.when(F.col("category").isNull(), F.lit("no_category")),
                F.when(F.col("outcome").isNull(), F.lit("no_outcome")),
                F.when(
                    F.col("min_confidence").isNotNull()
                    & F.col("max_confidence").isNotNull()
                    & (F.col("min_confidence") >= F.col("max_confidence")),
                    F.lit("empty_range"),
                ),
                F.when(
                    ~F.col("category").eqNullSafe(F.upper(F.trim(F.col("category"))))
                    | ~F.col("value").eqNullSafe(F.upper(F.trim(F.col("value")))),
                    F.lit("not_canonical"),
                ),
            )
        ).alias("problems"),
    ).select(
        "ruleset",
        "rule",
        F.explode("problems").alias("problem"),
        F.lit(None).cast("string").alias("other_rule"),
    )

    live = base.filter(F.col("category").isNotNull() & (_lo() < _hi())).select(
        "ruleset",
        "rule",
        "category",
        "value",
        _lo().alias("lo"),
        _hi().alias("hi"),
        F.struct("rule", "rule_id", "value", "min_confidence", "max_confidence", "outcome").alias("identity"),
    )
    a = live.alias("a")
    b = live.alias("b")
    same_value = a.join(
        b,
        (F.col("a.ruleset") == F.col("b.ruleset"))
        & (F.col("a.category") == F.col("b.category"))
        & (F.col("a.value") == F.col("b.value"))
        & (F.col("a.identity") < F.col("b.identity")),
    )
    any_value = a.filter(F.col("value").isNull()).join(
        b,
        (F.col("a.ruleset") == F.col("b.ruleset"))
        & (F.col("a.category") == F.col("b.category"))
        & (F.col("a.identity") != F.col("b.identity")),
    )
    def overlapping(candidates: DataFrame) -> DataFrame:
        return candidates.filter(F.greatest("a.lo", "b.lo") < F.least("a.hi", "b.hi")).select(
            F.col("a.ruleset").alias("ruleset"),
            F.least("a.rule", "b.rule").alias("rule"),
            F.lit("overlap").alias("problem"),
            F.greatest("a.rule", "b.rule").alias("other_rule"),
        )

    pairs = overlapping(same_value).unionByName(overlapping(any_value))
    return single.unionByName(pairs).distinct()


def valid_ruleset_names(rules: DataFrame) -> DataFrame:
    """Names of the rule sets that have no problem (one column ``ruleset``)."""
    names = rules.select("ruleset").distinct()
    bad = validate_rule_table(rules).select("ruleset").distinct()
    return names.join(bad, "ruleset", "left_anti")


#: Problems named in a refusal; it says so when there are more.
NAMED_PROBLEMS = 20


def _refusal(name: str, problems: Sequence[tuple[str, str, str | None]]) -> str:
    listed = ", ".join(
        f"{rule}:{problem}" + (f"/{other}" if other else "") for rule, problem, other in problems[:NAMED_PROBLEMS]
    )
    more = "; and more, see validate_rule_table" if len(problems) > NAMED_PROBLEMS else ""
    return f"rule set {name!r} is not valid: {listed}{more}"


@dataclass(frozen=True)
class StoredRuleSet:
    """A validated snapshot of one rule set, kept as a table."""

    name: str
    rules: DataFrame
    default: str = DEFAULT_OUTCOME

    def outcomes(self) -> list[str]:
        """Every outcome the set can give, default included, without repeats."""
        given = self.rules.select("outcome").distinct().orderBy("outcome").collect()
        return list(dict.fromkeys([*(r.outcome for r in given), self.default]))

    def compiled(self) -> RuleSet:
        """The same rules as ``CASE`` columns, for SQL functions, whose text must spell out every rule."""
        return RuleSet.of(self.name, [Rule(*r) for r in self.rules.select(*RULE_COLUMNS).orderBy("rule").collect()], self.default)


def snapshot_rules(rules: DataFrame) -> DataFrame:
    """Write the rules, each once, to the shared work folder and read them back.

    Later changes to the rule table do not reach a job that reads the copy, and
    Spark knows the copy's size when it plans a join.
    """
    path = new_work_dir(rules.sparkSession, "rules")
    once = distinct_rules(rules)
    once.write.parquet(path)
    return rules.sparkSession.read.schema(once.schema).parquet(path)


def load_ruleset(rules: DataFrame, name: str, default: str = DEFAULT_OUTCOME) -> StoredRuleSet:
    """Take a snapshot of the named set and validate it.

    Raises :class:`RuleSetError` when the set is unknown, has any problem or gives
    two rules one name; no decision job runs on such a set.
    """
    snapshot = snapshot_rules(rules.filter(F.col("ruleset") == F.lit(name)))
    if snapshot.isEmpty():
        raise RuleSetError(f"no rule set named {name!r}")
    found = validate_rule_table(snapshot).select("rule", "problem", "other_rule")
    problems = found.orderBy("rule", "problem", "other_rule").limit(NAMED_PROBLEMS + 1).collect()
    if problems:
        raise RuleSetError(_refusal(name, problems))
    if not snapshot.groupBy("rule").count().filter("count > 1").isEmpty():
        raise RuleSetError(f"rule set {name!r} repeats a rule name")
    return StoredRuleSet(name, snapshot, default)


def load_or_reuse(rules: DataFrame, known: RuleSet) -> RuleSet | StoredRuleSet:
    """``known`` itself where the table's set of that name holds exactly its rules, else the stored set.

    A policy that is also written in code then stays a ``CASE`` column, which scans can
    use to skip rows, and still follows the table when somebody changes it there.
    """
    stored = rules.filter(F.col("ruleset") == F.lit(known.name)).select(*RULE_COLUMNS).distinct()
    rows = stored.limit(len(known.rules) + 1).collect()
    if {Rule(*r) for r in rows} == set(known.rules):
        return known
    return load_ruleset(rules, known.name, known.default)


def _tens(score: Column) -> Column:
    """The ten a score lies in; those outside 0 to 100, and null, count to the nearest end."""
    return F.floor(F.greatest(F.least(F.coalesce(score, F.lit(0)), F.lit(100)), F.lit(0)) / 10).cast("int")


def by_score_tens(rules: DataFrame) -> DataFrame:
    """Each rule once for every ten of scores it covers (``tens``).

    With few categories, joining on them alone would send a hot one to a single task;
    scores are spread evenly, so their tens split it, for streams too.
    """
    last = F.coalesce(F.col("max_confidence") - 1, F.lit(100))
    return rules.withColumn("tens", F.explode(F.sequence(_tens(F.col("min_confidence")), _tens(last))))


def in_range(confidence: Column) -> Column:
    """Whether a score lies in a rule's range."""
    return (F.col("min_confidence").isNull() | (confidence >= F.col("min_confidence"))) & (
        F.col("max_confidence").isNull() | (confidence < F.col("max_confidence"))
    )


def matching(rules: DataFrame, category: Column, confidence: Column, value: Column | None = None) -> Column:
    """Join condition between events and rules prepared by :func:`by_score_tens`.

    Pass ``value`` for rules that name one, and leave it out for those that take any.
    """
    same = (category == rules["category"]) & (_tens(confidence) == rules["tens"]) & in_range(confidence)
    return same if value is None else same & (value == rules["value"])


def apply_stored_rules(
    df: DataFrame,
    stored: StoredRuleSet,
    category: str = "eventCategory",
    value: str = "eventValue",
    confidence: str = "confidence",
    out: str = "nextEvent",
    rule_out: str = "rule",
) -> DataFrame:
    """Decide each row by joining it with the rules; never adds rows.

    Rules naming a value join on category and value, rules for any value on
    category alone, both also on the ten the score lies in.  No broadcast is forced:
    Spark knows the snapshot's size and broadcasts it when it is small.  A validated
    set gives each row at most one match across both joins.
    """
    events = df.select(F.struct(*df.columns).alias("_event"))
    cat, val, conf = (F.col("_event").getField(c) for c in (category, value, confidence))
    tens = by_score_tens(stored.rules)
    exact, any_value = tens.filter("value is not null"), tens.filter("value is null")
    found = F.struct("rule", "outcome")
    first = events.join(exact, matching(exact, cat, conf, val), "left").select("_event", found.alias("_exact"))
    both = first.join(any_value, matching(any_value, cat, conf), "left").select("_event", "_exact", found.alias("_any"))
    return both.select(
        "_event.*",
        F.coalesce("_exact.rule", "_any.rule").alias(rule_out),
        F.coalesce("_exact.outcome", "_any.outcome", F.lit(stored.default)).alias(out),
    )
