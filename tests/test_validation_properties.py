"""The rule validator against a brute-force pairwise checker."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from nextaction.operators.decision_table import validate_rule_table
from nextaction.operators.rules import Rule

CATEGORIES = st.sampled_from(["A", "B", "b", " A", None])
VALUES = st.sampled_from(["X", "Y", "x", None])
BOUNDS = st.one_of(st.none(), st.integers(min_value=-5, max_value=110))


@st.composite
def rule_sets(draw):
    n = draw(st.integers(min_value=0, max_value=12))
    return [
        Rule(f"R{i}", draw(CATEGORIES), draw(VALUES), draw(BOUNDS), draw(BOUNDS), draw(st.sampled_from(["o", None])))
        for i in range(n)
    ]


def brute_force(rules):
    found = set()
    for r in rules:
        if r.category is None:
            found.add((r.name, "no_category", None))
        if r.outcome is None:
            found.add((r.name, "no_outcome", None))
        if r.min_confidence is not None and r.max_confidence is not None and r.min_confidence >= r.max_confidence:
            found.add((r.name, "empty_range", None))
        if any(t is not None and t != t.strip().upper() for t in (r.category, r.value)):
            found.add((r.name, "not_canonical", None))

    def points(r):
        lo = 0 if r.min_confidence is None else r.min_confidence
        hi = 101 if r.max_confidence is None else r.max_confidence
        return set(range(lo, hi))

    for i, a in enumerate(rules):
        for b in rules[i + 1 :]:
            if a.category is None or b.category is None or a.category != b.category:
                continue
            if not (a.value is None or b.value is None or a.value == b.value):
                continue
            pa, pb = points(a), points(b)
            if pa and pb and pa & pb:
                found.add((min(a.name, b.name), "overlap", max(a.name, b.name)))
    return found


@settings(max_examples=15, deadline=None)
@given(rule_sets())
def test_spark_validator_equals_brute_force(spark, rules):
    rows = [("s", r.name, r.category, r.value, r.min_confidence, r.max_confidence, r.outcome) for r in rules]
    df = spark.createDataFrame(
        rows,
        "ruleset string, rule string, category string, value string, "
        "min_confidence int, max_confidence int, outcome string",
    )
    got = {(r.rule, r.problem, r.other_rule) for r in validate_rule_table(df).collect()}
    assert got == brute_force(rules)


def python_decide(rules, category, value, confidence, default="DEFAULT_NEXT_ACTION"):
    for r in rules:
        if category is None or r.category != category:
            continue
        if r.value is not None and value != r.value:
            continue
        if confidence is None:
            if r.min_confidence is not None or r.max_confidence is not None:
                continue
        else:
            if r.min_confidence is not None and confidence < r.min_confidence:
                continue
            if r.max_confidence is not None and confidence >= r.max_confidence:
                continue
        return r.outcome
    return default


@st.composite
def valid_rule_sets(draw):
    """Rule sets without problems, built the way real ones are: score bands per kind."""
    rules = []

    def bands(category, value):
        cuts = sorted(draw(st.sets(st.integers(min_value=1, max_value=100), max_size=3)))
        edges = [None, *cuts, None]
        for lo, hi in zip(edges, edges[1:]):
            rules.append(Rule(f"R{len(rules)}", category, value, lo, hi, f"out-{len(rules)}"))

    for category in ("A", "B", "C"):
        mode = draw(st.sampled_from(["none", "any value", "by value"]))
        if mode == "any value":
            bands(category, None)
        elif mode == "by value":
            for value in sorted(draw(st.sets(st.sampled_from(["X", "Y", "Z"]), min_size=1))):
                bands(category, value)
    return draw(st.permutations(rules))


EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "a", " B", None]),
        st.sampled_from(["X", "Y", "Z", "x", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=100)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(valid_rule_sets(), EVENTS)
def test_all_decision_paths_agree_with_python(spark, rules, events):
    from nextaction.operators.decision_table import StoredRuleSet, apply_stored_rules
    from nextaction.operators.rules import RuleSet, apply_rules

    assert not brute_force(rules)
    ruleset = RuleSet.of("random", rules)
    df = spark.createDataFrame(
        [(i, c, v, s) for i, (c, v, s) in enumerate(events)],
        "id int, eventCategory string, eventValue string, confidence int",
    )
    table = spark.createDataFrame(
        [(r.name, r.category, r.value, r.min_confidence, r.max_confidence, r.outcome) for r in rules],
        "rule string, category string, value string, min_confidence int, max_confidence int, outcome string",
    )
    want = {i: python_decide(rules, c, v, s) for i, (c, v, s) in enumerate(events)}
    cased = {r.id: r.nextEvent for r in apply_rules(df, ruleset).collect()}
    stored = apply_stored_rules(df, StoredRuleSet("random", table)).collect()
    assert cased == want
    assert len(stored) == len(events) and {r.id: r.nextEvent for r in stored} == want
