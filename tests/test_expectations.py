"""Tests for data quality rules: row handling by severity and violation counts."""

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.samples import create_bronze_df, load, record
from tillhouse.model.entities import CUSTOMERS, ENTITIES
from tillhouse.model.rules import (
    OnBreach,
    QualityRule,
    RuleBreach,
    Severity,
    run_with_quarantine_fallback,
)
from tillhouse.model.star import GOLD_TABLES
from tillhouse.operators.expectations import (
    is_accepted,
    violates_fail_rule,
    get_rejected_rows,
    rule_counts,
)
from tillhouse.operators.refining import get_valid_arrivals
from tillhouse.operators.stacking import create_local_dataframe

RULES = (
    QualityRule("must", Severity.FAIL, "a"),
    QualityRule("should", Severity.DROP, "b"),
    QualityRule("may", Severity.WARN, "c"),
)
OUTCOMES = [
    ("clean", True, True, True),
    ("warned", True, True, False),
    ("warned by null", True, True, None),
    ("dropped", True, False, True),
    ("dropped by null", True, None, True),
    ("failed by null", None, True, True),
    ("failed and dropped", False, False, True),
]


def outcomes(spark):
    return create_local_dataframe(
        spark, OUTCOMES, "name string, a boolean, b boolean, c boolean"
    )


def test_accepts_only_clean_and_warning_rows(spark):
    assert collect_sorted_values(
        outcomes(spark).filter(is_accepted(RULES)), "name"
    ) == ["clean", "warned", "warned by null"]


def test_drop_rule_does_not_mask_fail_rule(spark):
    assert collect_sorted_values(
        outcomes(spark).filter(violates_fail_rule(RULES)), "name"
    ) == ["failed and dropped", "failed by null"]


def test_rejected_rows_list_all_violated_rules(spark):
    assert collect_sorted_rows(
        get_rejected_rows(outcomes(spark), RULES), "name", "broken_rules"
    ) == [
        ("dropped", ["should"]),
        ("dropped by null", ["should"]),
        ("failed and dropped", ["must", "should"]),
        ("failed by null", ["must"]),
    ]


def test_violations_are_counted_independently_per_rule(spark):
    counts_df = rule_counts(outcomes(spark), RULES)
    assert collect_sorted_rows(counts_df) == [
        ("may", "warn", 7, 2),
        ("must", "fail", 7, 2),
        ("should", "drop", 7, 3),
    ]


def test_email_validation_requires_literal_dot_and_full_match(spark):
    # Synthetic email addresses.
    emails = [
        "a@b.example",
        " A@B.EXAMPLE ",
        "a@localhost",
        "a@bcde",
        "a@b.example\n",
        "a b@c.example",
        "",
        None,
    ]
    customers = load(
        0, *(record(CUSTOMERS, key, email=email) for key, email in enumerate(emails))
    )
    assert collect_sorted_values(
        get_valid_arrivals(create_bronze_df(spark, CUSTOMERS, customers), CUSTOMERS),
        "customer_id",
    ) == [0, 1]


def test_rule_names_are_unique_across_tables():
    names = [rule.name for table in (*ENTITIES, *GOLD_TABLES) for rule in table.rules]
    assert len(names) == len(set(names)) == 21


def test_update_is_retried_with_quarantine_only_after_violation():
    attempts = []

    def failing_update(policy):
        attempts.append(policy)
        if policy is OnBreach.STOP:
            raise RuleBreach("pedidos", ["must"], 1)

    run_with_quarantine_fallback(attempts.append)
    run_with_quarantine_fallback(failing_update)
    assert attempts == [OnBreach.STOP, OnBreach.STOP, OnBreach.QUARANTINE]
