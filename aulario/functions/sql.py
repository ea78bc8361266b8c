"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations


def literal(value: str | int) -> str:
    """Render a string or integer as a SQL literal that is unaffected by escaping rules and variable substitution."""
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if set(value).isdisjoint("'\\$")
        else f"string(X'{value.encode().hex()}')"
    )


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
