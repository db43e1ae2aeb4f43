"""Rule cases: both sides of each threshold, nulls, wrong case, odd variants."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from nextaction.operators.cards import SHIPPED_RULES
from nextaction.operators.decision_table import apply_stored_rules, load_ruleset
from nextaction.operators.rules import DEFAULT_OUTCOME, Rule, RuleSet, apply_rules
from nextaction.sources import tables

# (eventCategory, eventValue, confidence, expected nextEvent); the score is supplied.
RULE_CASES = [
    ("CC_TRANSACTION", "AIRLINE_PURCHASE", 0, "CC_PAYMENT_DECLINED"),
    ("CC_TRANSACTION", "HOTEL_PURCHASE", 24, "CC_PAYMENT_DECLINED"),
    ("CC_TRANSACTION", "HOTEL_PURCHASE", 25, "CC_PAYMENT_APPROVED"),
    ("CC_TRANSACTION", None, 100, "CC_PAYMENT_APPROVED"),
    ("CC_TRANSACTION", "LATE_PAYMENT", 80, "CC_PAYMENT_APPROVED"),
    ("CC_BALANCE_PAYMENT", "LATE_PAYMENT", 74, "LATE_PAYMENT_NO_WAIVER"),
    ("CC_BALANCE_PAYMENT", "LATE_PAYMENT", 75, "LATE_PAYMENT_WAIVER"),
    ("CC_BALANCE_PAYMENT", "MIN_DUE", 0, "CC_PAYMENT_RECEIVED"),
    ("DISPUTES", "CASE_CREATED", 50, "DISPUTE_CASE_CREATED"),
    ("DISPUTES", "CASE_CLOSED", 50, "DISPUTE_CASE_CLOSED"),
    ("ONLINE_ACCOUNT", "PAYMENT_FAILURE", 100, "ONLINE_PAYMENT_FAILURE"),
    ("ONLINE_ACCOUNT", "PAYMENT_SUCCESS", 0, "ONLINE_PAYMENT_SUCCESS"),
    ("CC_BALANCE_PAYMENT", None, 90, DEFAULT_OUTCOME),
    ("DISPUTES", "MIN_DUE", 50, DEFAULT_OUTCOME),
    ("disputes", "CASE_CREATED", 50, DEFAULT_OUTCOME),
    (None, "CASE_CREATED", 50, DEFAULT_OUTCOME),
    (" CC_TRANSACTION", "POS", 90, DEFAULT_OUTCOME),
    ("CC_TRANSACTION​", "POS", 90, DEFAULT_OUTCOME),
    ("ＣＣ_ＴＲＡＮＳＡＣＴＩＯＮ", "POS", 90, DEFAULT_OUTCOME),
    ("DISPUTES", "case_created", 50, DEFAULT_OUTCOME),
    ("CC_TRANSACTION", "POS", None, DEFAULT_OUTCOME),
]

SCHEMA = "eventCategory string, eventValue string, confidence int, expected string"


def test_shipped_rules_on_cases(spark):
    df = spark.createDataFrame(RULE_CASES, SCHEMA)
    got = apply_rules(df, SHIPPED_RULES).collect()
    assert [(r.eventCategory, r.eventValue, r.confidence, r.nextEvent) for r in got] == [
        (c, v, s, e) for c, v, s, e in RULE_CASES
    ]


def test_decision_table_agrees_with_case(spark, sf_small):
    df = spark.createDataFrame(RULE_CASES, SCHEMA)
    got = apply_stored_rules(df, load_ruleset(tables.rule_table(spark, sf_small), "cards_default")).collect()
    assert len(got) == len(RULE_CASES)
    assert all(r.nextEvent == r.expected for r in got)


def test_rule_column_names_the_match(spark):
    df = spark.createDataFrame([("CC_TRANSACTION", None, 30, ""), ("X", None, 30, "")], SCHEMA)
    got = apply_rules(df, SHIPPED_RULES, rule_out="rule").collect()
    assert [r.rule for r in got] == ["R1", None]


def test_first_listed_rule_wins_when_rules_overlap(spark):
    rules = RuleSet.of(
        "user",
        [Rule("broad", "DISPUTES", None, None, None, "A"), Rule("narrow", "DISPUTES", "CASE_CLOSED", None, None, "B")],
    )
    df = spark.createDataFrame([("DISPUTES", "CASE_CLOSED", 1, "A")], SCHEMA)
    assert apply_rules(df, rules).first().nextEvent == "A"


def test_sql_text_equals_column(spark):
    rows = [
        (c, v, s)
        for c in ["CC_TRANSACTION", "CC_BALANCE_PAYMENT", "DISPUTES", "ONLINE_ACCOUNT", "X", None]
        for v in ["LATE_PAYMENT", "MIN_DUE", "CASE_CLOSED", "PAYMENT_SUCCESS", None]
        for s in range(101)
    ]
    df = spark.createDataFrame(rows, "eventCategory string, eventValue string, confidence int")
    sql = SHIPPED_RULES.outcome_sql("eventCategory", "eventValue", "confidence")
    diff = df.filter(F.expr(sql) != SHIPPED_RULES.outcome_column())
    assert diff.count() == 0


def test_rule_names_must_be_unique():
    with pytest.raises(ValueError):
        RuleSet.of("dup", [Rule("R", "A", None, None, None, "x"), Rule("R", "B", None, None, None, "y")])


def test_decision_plan_is_narrow(spark):
    df = spark.createDataFrame(RULE_CASES, SCHEMA)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        apply_rules(df, SHIPPED_RULES).explain()
    plan = out.getvalue()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
