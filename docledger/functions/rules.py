"""Evaluate ordered rules, given as a mapping from outcome to condition."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

Rules = Mapping[str, Column]


def first_matching_outcome(rules: Rules, otherwise: str | None = None) -> Column:
    """Return the outcome of the first matching rule. Null conditions are treated as false."""
    (outcome, condition), *remaining_rules = rules.items()
    case_expr = when(condition, outcome)
    for outcome, condition in remaining_rules:
        case_expr = case_expr.when(condition, outcome)
    return case_expr.otherwise(otherwise)


def all_matching_outcomes(rules: Rules) -> Column:
    """Return the outcomes of all matching rules as a comma-separated string, in rule order."""
    return concat_ws(
        ",", *[when(condition, outcome) for outcome, condition in rules.items()]
    )
