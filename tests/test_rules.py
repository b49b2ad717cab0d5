from __future__ import annotations

import pytest

from cupel import Rule, RuleSet, RuleViolation
from cupel.session import create_small_df
from tests.support import assert_rows

RULES = RuleSet(
    (
        Rule("has_id", "id IS NOT NULL", "drop"),
        Rule("small", "amount < 10"),
        Rule("positive", "amount > 0", "DROP"),
        Rule("odd", "amount % 2 = 1", "warn"),
    )
)


@pytest.fixture
def rows(spark):
    data = [(1, 5), (2, 20), (3, None), (None, -1), (1, 5)]
    return create_small_df(spark, data, "id int, amount int")


def test_every_row_is_either_accepted_or_rejected(rows):
    assert_rows(RULES.accepted(rows), [(1, 5), (1, 5), (2, 20)])
    assert_rows(
        RULES.rejected(rows), [(3, None, "positive"), (None, -1, "has_id,positive")]
    )


def test_warnings_are_listed_in_rule_order(rows):
    flagged_df = RULES.with_warnings(RULES.accepted(rows))
    assert_rows(flagged_df, [(1, 5, ""), (1, 5, ""), (2, 20, "small,odd")])


def test_rules_evaluate_all_rows_and_count_null_as_violation(rows):
    stats = RULES.tally(rows)
    assert (stats.rows, stats.dropped_rows, list(stats.violations.values())) == (
        5,
        2,
        [1, 2, 2, 3],
    )
    stats.enforce()
    assert_rows(
        RULES.metrics(rows).filter("action = 'drop'"),
        [("has_id", "drop", 4, 1, 0.2), ("positive", "drop", 3, 2, 0.4)],
    )


def test_fail_rule_applies_to_dropped_rows(rows):
    rules = RuleSet((*RULES.rules, Rule("priced", "amount IS NOT NULL", "Fail")))
    with pytest.raises(RuleViolation, match="priced by 1 of 5 rows"):
        rules.tally(rows).enforce()


def test_missing_or_unknown_action_defaults_to_warn(caplog):
    rule_configs = [
        {"name": "a", "constraint": "true"},
        {"name": "b", "constraint": "true", "action": "dorp"},
    ]
    assert [rule.action for rule in RuleSet.from_config(rule_configs).rules] == [
        "warn",
        "warn",
    ]
    assert "dorp" in caplog.text


def test_empty_rule_set_accepts_all_rows(rows):
    assert RuleSet().accepted(rows).count() == 5
    assert RuleSet().rejected(rows).isEmpty() and RuleSet().metrics(rows).isEmpty()


def test_rule_names_must_be_unique():
    with pytest.raises(ValueError, match="must differ"):
        RuleSet((Rule("a", "true"), Rule("a", "false")))
