"""Single rules on DataFrames: relational, missing values, profiles and features."""

from rinse.operators.errors import RuleError

__all__ = ["RuleError"]
