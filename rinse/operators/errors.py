"""The error raised when a rule cannot run on a table."""


class RuleError(ValueError):
    """A rule is malformed or does not fit the table (absent column, bad value).

    Raised while the plan is built, before Spark reads any data.
    """
