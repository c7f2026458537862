"""Format Python constants as typed Spark SQL literals."""

from collections.abc import Iterable
from datetime import date

Constant = str | int | float | date


def double(value: float | None) -> str:
    """Return a full-precision DOUBLE literal. Spark SQL would parse a bare ``0.28`` as DECIMAL."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def literal(value: Constant) -> str:
    """Return a SQL literal whose type matches the value's Python type."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return double(value) if isinstance(value, float) else str(value)


def array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def literal_at(values: Iterable[Constant], index: str) -> str:
    """Look up a constant by 0-based ``index``, returning null if it is out of bounds."""
    return f"get({array(map(literal, values))}, {index})"
