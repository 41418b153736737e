"""Row-level transformations that take and return Spark SQL expression strings.

They compose like column functions (``label("origin")``, ``digits(trimmed("phone"))``) and are used in ``selectExpr``,
``where`` or :func:`~funnelhouse.functions.expressions.named_columns`. With strings instead of ``Column`` objects, a
projection of fifty cleaned columns takes fifty JVM calls rather than several thousand. All of them use only
built-in functions, and their results do not depend on the session time zone or ANSI mode.
"""
