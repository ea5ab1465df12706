"""Helpers for rendering identifiers and literals as Spark SQL.

Expressions with hundreds of terms, such as a scorecard, are built as SQL strings and parsed in one
call. Building them from ``Column`` objects costs a JVM round trip per term.
"""

import math
from collections.abc import Iterable


def quoted(column: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a lossless SQL literal. Floats parse as doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def typed_array_sql(elements: Iterable[str], element_type: str) -> str:
    """Build a SQL array expression that keeps its element type even when empty."""
    casts = ", ".join(f"CAST({element} AS {element_type})" for element in elements)
    return f"array({casts})" if casts else f"CAST(array() AS array<{element_type} >)"


def isolate_codegen(expression: str) -> str:
    """Return an equivalent expression that compiles to a separate method within a projection.

    Whole-stage codegen emits one Java method per stage, and the JVM does not JIT-compile methods
    over 8,000 bytes, making them many times slower. Only common subexpressions are extracted into
    their own methods, so the expression is deliberately repeated.
    """
    return f"least({expression}, {expression})"
