"""Helpers for building complex SQL expressions as strings."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return an exact SQL double literal. Spark would parse a plain ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Return a SQL string literal with special characters escaped."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def let(bindings: dict[str, str], body: str) -> str:
    """Build a single expression that evaluates each binding once, in order, and then evaluates ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def finite(value: str) -> str:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"
