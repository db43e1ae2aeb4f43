"""Comparing rule sets over the same events: hit counts and what-if moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextaction.operators.decision_table import StoredRuleSet, apply_stored_rules, by_score_tens, in_range, matching
from nextaction.operators.rules import DEFAULT_OUTCOME, RuleSet, apply_rules

#: All that rules look at.
CASE_FIELDS = ("eventCategory", "eventValue", "confidence")


def counted_cases(scored: DataFrame) -> DataFrame:
    """``cases``: how many rows there are of each category, value and score."""
    return scored.groupBy(*CASE_FIELDS).agg(F.count(F.lit(1)).alias("cases"))


def rule_hit_counts(scored: DataFrame, rules: DataFrame, default: str = DEFAULT_OUTCOME) -> DataFrame:
    """Hits of every rule in ``rules``, plus each set's unmatched rows.

    ``rules`` holds the rules of any number of valid sets.  Rows are first counted by
    what rules look at, so each is read once and only counts meet the rules.
    """
    cases, tens = counted_cases(scored), by_score_tens(rules)
    exact, any_value = tens.filter("value is not null"), tens.filter("value is null")
    seen = [F.col(c) for c in ("eventCategory", "confidence", "eventValue")]
    hits = F.struct("ruleset", "rule", "outcome", "cases")
    matched = (
        exact.join(cases, matching(exact, *seen), "left")
        .select(hits.alias("hit"))
        .union(any_value.join(cases, matching(any_value, *seen[:2]), "left").select(hits.alias("hit")))
        .groupBy("hit.ruleset", "hit.rule", "hit.outcome")
        .agg(F.coalesce(F.sum("hit.cases"), F.lit(0)).alias("hits"))
    )
    total = F.coalesce(cases.agg(F.sum("cases")).scalar(), F.lit(0))
    unmatched = matched.groupBy("ruleset").agg((total - F.sum("hits")).alias("hits"))
    return matched.union(unmatched.select("ruleset", F.lit(None).cast("string"), F.lit(default), "hits"))


def decide_with(
    scored: DataFrame, ruleset: RuleSet | StoredRuleSet, out: str, rule_out: str, confidence: str = "confidence"
) -> DataFrame:
    """Add the outcome and matching rule of ``ruleset``, whichever form it has."""
    apply = apply_stored_rules if isinstance(ruleset, StoredRuleSet) else apply_rules
    return apply(scored, ruleset, confidence=confidence, out=out, rule_out=rule_out)


def what_if(
    scored: DataFrame, current: RuleSet | StoredRuleSet, candidate: RuleSet | StoredRuleSet
) -> DataFrame:
    """Rows per (current_outcome, candidate_outcome) pair, unchanged pairs included.

    Rows are counted by what rules look at before any rule is applied.
    """
    decided = decide_with(counted_cases(scored), current, "current_outcome", "_current_rule")
    decided = decide_with(decided, candidate, "candidate_outcome", "_candidate_rule")
    return decided.groupBy("current_outcome", "candidate_outcome").agg(F.sum("cases").alias("rows"))


def check_rule_grid(grid: DataFrame, code_rules: RuleSet, stored_rules: StoredRuleSet) -> DataFrame:
    """Apply rules to a grid of different (eventCategory, eventValue, confidence) cases.

    ``matches`` counts the stored rules matching each case; ``nextEvent`` is the rules
    written as code and ``table_outcome`` the stored rules applied as a decision table.
    For a valid set, ``matches`` is 0 or 1 and the two outcomes agree everywhere.
    """
    fits = (F.col("eventCategory") == F.col("category")) & in_range(F.col("confidence"))
    fits &= F.col("value").isNull() | (F.col("eventValue") == F.col("value"))
    matches = grid.join(stored_rules.rules, fits, "left").groupBy(*CASE_FIELDS).agg(F.count("rule").cast("int").alias("matches"))
    decided = apply_stored_rules(matches, stored_rules, out="table_outcome", rule_out="_rule")
    return decided.select(*CASE_FIELDS, "matches", code_rules.outcome_column().alias("nextEvent"), "table_outcome")


def score_source_what_if(scored: DataFrame, ruleset: RuleSet | StoredRuleSet) -> DataFrame:
    """Rows per (outcome with the built-in score, outcome with the supplied score).

    ``scored`` carries ``confidence`` (built-in) and ``supplied`` (a scorer's
    score or null, in which case the built-in score stands).  Unchanged pairs
    are included, so rows sum to the input row count.
    """
    both = scored.withColumn("_supplied_or_hash", F.coalesce(F.col("supplied"), F.col("confidence")))
    first = decide_with(both, ruleset, "hash_outcome", "_hash_rule")
    pairs = decide_with(first, ruleset, "supplied_outcome", "_supplied_rule", confidence="_supplied_or_hash")
    return pairs.groupBy("hash_outcome", "supplied_outcome").agg(F.count(F.lit(1)).alias("rows"))


def changed_decisions(
    scored: DataFrame, current: RuleSet | StoredRuleSet, candidate: RuleSet | StoredRuleSet
) -> DataFrame:
    """Every row whose next action differs between two rule sets, with both outcomes.

    The row-level companion of :func:`what_if`: the same single pass, then
    only the rows that would move.
    """
    decided = decide_with(scored, current, "current_outcome", "_current_rule")
    decided = decide_with(decided, candidate, "candidate_outcome", "_candidate_rule")
    return decided.filter(F.col("current_outcome") != F.col("candidate_outcome")).drop(
        "_current_rule", "_candidate_rule"
    )
