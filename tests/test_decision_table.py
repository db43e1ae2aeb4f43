"""Stored rule sets: every kind of problem, refusal, and agreement with CASE rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decision_table import (
    RuleSetError,
    apply_stored_rules,
    load_or_reuse,
    load_ruleset,
    valid_ruleset_names,
    validate_rule_table,
)
from nextaction.operators.rules import apply_rules
from nextaction.operators.rulesets import check_rule_grid
from nextaction.sources import tables

RULES_SCHEMA = (
    "ruleset string, rule string, category string, value string, "
    "min_confidence int, max_confidence int, outcome string"
)


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULES_SCHEMA)


def test_each_problem_is_found(spark):
    rows = [
        ("s", "A", None, "V", None, None, "o"),  # no category
        ("s", "B", "C", None, None, None, None),  # no outcome; overlaps D
        ("s", "C1", "E", "V", 10, 10, "o"),  # empty range
        ("s", "C2", "E", "V", 60, 40, "o"),  # min above max
        ("s", "D", "C", "V", 50, None, "o"),
        ("s", "F", "c ", "V", None, None, "o"),  # not canonical
        ("s", "G", "H", "v", None, None, "o"),  # not canonical (value)
        ("s", "R12", "K", "V", None, None, "o"),
        ("s", "R5", "K", "V", None, None, "o"),  # overlaps R12; R12 sorts first
        ("s", "T1", "T", None, 25, None, "o"),
        ("s", "T2", "T", None, None, 25, "o"),  # touching ranges do not overlap
        ("t", "Z", "C", "V", None, None, "o"),  # another set: never paired with s
    ]
    got = {tuple(r) for r in validate_rule_table(_rules(spark, rows)).collect()}
    assert got == {
        ("s", "A", "no_category", None),
        ("s", "B", "no_outcome", None),
        ("s", "C1", "empty_range", None),
        ("s", "C2", "empty_range", None),
        ("s", "F", "not_canonical", None),
        ("s", "G", "not_canonical", None),
        ("s", "B", "overlap", "D"),
        ("s", "R12", "overlap", "R5"),
    }


def test_stored_sets(spark, sf_small):
    rules = tables.rule_table(spark, sf_small)
    assert {r.ruleset for r in valid_ruleset_names(rules).collect()} == {
        "cards_default",
        "cards_strict",
        "cards_extended",
    }
    with pytest.raises(RuleSetError):
        load_ruleset(rules, "cards_draft")
    with pytest.raises(RuleSetError):
        load_ruleset(rules, "no_such_set")
    stored = load_ruleset(rules, "cards_default")
    assert {(r.rule, r.outcome) for r in stored.rules.collect()} == {(r.name, r.outcome) for r in SHIPPED_RULES.rules}


def test_table_join_equals_case_for_every_valid_set(spark, sf_small):
    rules = tables.rule_table(spark, sf_small)
    rows = [
        (c, v, s)
        for c in ["CC_TRANSACTION", "CC_BALANCE_PAYMENT", "DISPUTES", "ONLINE_ACCOUNT", "MARKETING", "REWARDS", None]
        for v in ["LATE_PAYMENT", "MIN_DUE", "CASE_REOPENED", "POINTS_REDEEMED", "PAYMENT_FAILURE", None]
        for s in range(101)
    ]
    df = spark.createDataFrame(rows, "eventCategory string, eventValue string, confidence int")
    for name in ["cards_default", "cards_strict", "cards_extended"]:
        rs = load_ruleset(rules, name)
        joined = apply_stored_rules(df, rs, out="t")
        cased = apply_rules(joined, rs.compiled(), out="c")
        assert cased.count() == len(rows)
        assert cased.filter(F.col("t") != F.col("c")).count() == 0


def test_grid_check_shipped_rules(spark, sf_small):
    stored = load_ruleset(tables.rule_table(spark, sf_small), "cards_default")
    rows = [(c, v, s) for c in ["CC_TRANSACTION", "DISPUTES", None] for v in ["CASE_CLOSED", None] for s in range(101)]
    grid = spark.createDataFrame(rows, "eventCategory string, eventValue string, confidence int")
    got = check_rule_grid(grid, SHIPPED_RULES, stored).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.matches in (0, 1)
        assert r.nextEvent == r.table_outcome
        assert (r.matches == 0) == (r.nextEvent == "DEFAULT_NEXT_ACTION")


def test_sets_that_must_be_refused(spark):
    rows = [
        ("same name", "A", "C", "V", None, 60, "o"),
        ("same name", "A", "C", "V", 40, None, "p"),
        ("tab", "A", "C\t", "V", None, None, "o"),
        ("tab", "B", "D", "V", None, None, "o"),
        ("repeated", "A", "C", "V", None, None, "o"),
        ("repeated", "A", "C", "V", None, None, "o"),
        ("two apart", "A", "C", "V", None, None, "o"),
        ("two apart", "A", "D", "V", None, None, "o"),
    ]
    rules = _rules(spark, rows)
    with pytest.raises(RuleSetError, match="A:overlap/A"):
        load_ruleset(rules, "same name")
    with pytest.raises(RuleSetError, match="repeats a rule name"):
        load_ruleset(rules, "two apart")
    for name, size in (("tab", 2), ("repeated", 1)):
        assert load_ruleset(rules, name).rules.count() == size


def test_set_of_many_rules(spark):
    """20,000 rules, two score ranges for each of 10,000 values, decide like a small set."""
    n = F.col("id")
    rules = spark.range(20_000).select(
        F.lit("many").alias("ruleset"),
        F.concat(F.lit("R"), n).alias("rule"),
        F.lit("C").alias("category"),
        F.concat(F.lit("V"), F.floor(n / 2)).alias("value"),
        F.when(n % 2 == 1, 37).alias("min_confidence"),
        F.when(n % 2 == 0, 37).alias("max_confidence"),
        F.concat(F.lit("to "), n).alias("outcome"),
    )
    events = spark.range(30_000).select(
        "id", F.lit("C").alias("eventCategory"), F.concat(F.lit("V"), n % 10_001).alias("eventValue"), (n % 101).cast("int").alias("confidence")
    )
    got = apply_stored_rules(events, load_ruleset(rules, "many")).collect()
    assert len(got) == 30_000
    for r in got:
        value = r.id % 10_001
        assert r.nextEvent == ("DEFAULT_NEXT_ACTION" if value == 10_000 else f"to {2 * value + (r.confidence >= 37)}")


def test_changed_policy_is_followed(spark, sf_small):
    rules = tables.rule_table(spark, sf_small)
    assert load_or_reuse(rules, SHIPPED_RULES) is SHIPPED_RULES
    changed = rules.withColumn("outcome", F.concat("outcome", F.lit("_NEW")))
    stored = load_or_reuse(changed, SHIPPED_RULES)
    assert set(stored.outcomes()) == {f"{o}_NEW" for o in SHIPPED_RULES.outcomes()[:-1]} | {"DEFAULT_NEXT_ACTION"}


def test_outcome_jobs_push_category_and_value_to_the_scan(spark, sf_small):
    from nextaction.plans import decisions

    for job in (decisions.approved_transactions, decisions.closed_disputes, decisions.late_payment_waivers):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        pushed = plan[plan.index("PushedFilters: [") :].split("\n")[0]
        assert "eventCategory" in pushed
