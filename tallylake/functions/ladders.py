"""First-match classification with declarative CASE WHEN rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CaseWhenRules:
    """Ordered mapping of SQL conditions to labels; the first match determines the label.

    A condition that evaluates to null doesn't match, so incomplete rows fall through to
    `otherwise`.
    """

    steps: Mapping[str, str | int]
    otherwise: str | int

    def label(self) -> Column:
        """Build a single CASE expression that labels each row."""
        if not self.steps:
            return F.lit(self.otherwise)
        (condition, label), *rest = self.steps.items()
        case_expr = F.when(F.expr(condition), label)
        for condition, label in rest:
            case_expr = case_expr.when(F.expr(condition), label)
        return case_expr.otherwise(self.otherwise)


def null_safe_flag(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))
