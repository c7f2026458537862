"""Numeric SQL expressions shared by the score, amount and metric calculations."""

from collections.abc import Iterable, Mapping

from tierwise.functions.literals import double


def total(values: Iterable[str]) -> str:
    """Add the expressions from left to right."""
    return f"({' + '.join(values)})"


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Multiply each expression by its weight and add the terms in mapping order."""
    return total(f"{value} * {double(weight)}" for value, weight in weights.items())


def positive_part(value: str) -> str:
    """Replace negative and null values with 0."""
    return f"greatest({value}, 0)"


def clip_to_unit_interval(value: str) -> str:
    """Clip the value to [0, 1], treating null as 0."""
    return f"least({positive_part(value)}, 1)"


def clip_upper(value: str, cap: str) -> str:
    """Clip the value to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return f"IF({value} > {cap}, {cap}, {value})"


def log_scale(value: str, cap: str) -> str:
    """Log-scale a heavy-tailed amount to [0, 1]. Always returns 0 if ``cap`` is not positive."""
    return f"IF({cap} > 0, least(log1p({positive_part(value)}) / log1p({cap}), 1), 0)"


def propensity_factor(propensity: str, floor: float) -> str:
    """Linearly rescale a propensity from [0, 1] to [``floor``, 1]."""
    return f"({double(floor)} + {double(1 - floor)} * {propensity})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def sum_or_zero(value: str, where: str | None = None) -> str:
    """Sum the value over the rows matching ``where``, returning 0 if there is nothing to sum."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"
