"""Row validation against data quality rules.

Fail rule violations are counted after the rows are written, never raised from inside a query plan:
Catalyst may prune a `raise_error` column, or push it below a join onto rows that never match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.rules import QualityRule, Severity


def _all_rules_pass_sql(rules: Iterable[QualityRule]) -> str:
    return (
        " AND ".join(f"coalesce({rule.predicate}, false)" for rule in rules) or "true"
    )


def _any_rule_violated_sql(*rules: QualityRule) -> str:
    return f"NOT ({_all_rules_pass_sql(rules)})"


def fail_rules(rules: Iterable[QualityRule]) -> list[QualityRule]:
    """Return the rules that abort an update when violated."""
    return [rule for rule in rules if rule.severity is Severity.FAIL]


def violates_any_rule(*rules: QualityRule) -> Column:
    """Return a predicate for rows where any rule evaluates to false or null."""
    return F.expr(_any_rule_violated_sql(*rules))


def violates_fail_rule(rules: Iterable[QualityRule]) -> Column:
    """Return a predicate for rows that violate a fail rule, even if a drop rule would remove them anyway."""
    return violates_any_rule(*fail_rules(rules))


def is_accepted(rules: Iterable[QualityRule]) -> Column:
    """Return a predicate for rows that pass all fail and drop rules and can be published."""
    return F.expr(
        _all_rules_pass_sql(
            rule for rule in rules if rule.severity is not Severity.WARN
        )
    )


def broken_rules(rules: Iterable[QualityRule]) -> Column:
    """Return an array column with the names of all rules that the row violates."""
    names_sql = ", ".join(
        f"if({_any_rule_violated_sql(rule)}, '{rule.name}', NULL)" for rule in rules
    )
    return F.expr(f"array_compact(array({names_sql}))")


def get_rejected_rows(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the rejected rows to quarantine, with their violations listed in `broken_rules`."""
    return df.filter(~is_accepted(rules)).withColumn(
        "broken_rules", broken_rules(rules)
    )


def violation_counts(rules: Iterable[QualityRule]) -> list[Column]:
    """Return one violation count aggregate per rule, aliased to the rule name."""
    return [
        F.expr(f"count_if({_any_rule_violated_sql(rule)}) AS {rule.name}")
        for rule in rules
    ]


def rule_counts(
    df: DataFrame, rules: Sequence[QualityRule], *group_cols: str
) -> DataFrame:
    """Compute `rule_name`, `severity`, `checked` and `failed` for each rule and group in a single pass."""
    totals = df.groupBy(*group_cols).agg(
        F.expr("count(*) AS checked"), *violation_counts(rules)
    )
    stack_args = ", ".join(
        f"'{rule.name}', '{rule.severity.value}', checked, {rule.name}"
        for rule in rules
    )
    return totals.selectExpr(
        *group_cols,
        f"stack({len(rules)}, {stack_args}) AS (rule_name, severity, checked, failed)",
    )
