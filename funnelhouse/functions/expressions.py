"""Helpers for building Spark SQL expression strings safely."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Return a SQL string literal, escaping non-printable characters to keep query plans readable."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Prevent Spark from substituting ${name} with config values or environment variables.
    escaped = escaped.replace("${", "$\\u007B")
    return (
        "'"
        + "".join(
            c if c.isprintable() or ord(c) > 0xFFFF else f"\\u{ord(c):04X}"
            for c in escaped
        )
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Return comma-separated quoted column names."""
    return ", ".join(map(identifier, names))


def bind_once(value: str, build_expr: Callable[[str], str]) -> str:
    """Apply ``build_expr`` in a SQL lambda so that ``value`` is evaluated once, however often it is referenced.

    This also keeps wide projections fast. Without lambdas, Spark generates a single method that becomes too large for
    the JVM to compile beyond a few cleaned columns. With a lambda, it generates a short method per column.
    """
    return f"transform(array({value}), _bound -> {build_expr('_bound')})[0]"


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` and ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]
