"""Number grammar of attribute text.

Attribute values arrive as text.  A value counts as a number when it follows
the grammar of a decimal floating literal: optional surrounding white space,
an optional sign, digits with an optional fraction and exponent (single
underscores allowed between digits), or ``nan`` / ``inf`` / ``infinity`` in
any case.  Whole numbers are the sign-and-digits subset of that grammar.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_WS = r"[\s\x1c-\x1f]*"
_DIGITS = r"[0-9](?:_?[0-9])*"
# Decimal literal: digits[.digits][exp] | .digits[exp]
NUMBER_PATTERN = (
    r"(?U)^" + _WS + r"[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\."
    + _DIGITS + r")(?:[eE][+-]?" + _DIGITS + r")?)" + _WS + r"$")
SPECIAL_PATTERN = r"(?iU)^" + _WS + r"[+-]?(?:nan|inf|infinity)" + _WS + r"$"
NAN_PATTERN = r"(?iU)^" + _WS + r"[+-]?nan" + _WS + r"$"
WHOLE_PATTERN = r"(?U)^" + _WS + r"[+-]?" + _DIGITS + _WS + r"$"
_STRIP = r"(?U)[\s\x1c-\x1f_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text) -> Column:
    """True when the text is a number by the grammar above; NULL stays NULL."""
    t = _col(text)
    return t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_PATTERN)


def is_nan_text(text) -> Column:
    return _col(text).rlike(NAN_PATTERN)


def number_value(text) -> Column:
    """The double value of number text (NaN and infinities included), else NULL."""
    t = _col(text)
    cleaned = F.regexp_replace(t, _STRIP, "")
    return (F.when(t.rlike(NUMBER_PATTERN), cleaned.try_cast("double"))
            .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
            .when(t.rlike(SPECIAL_PATTERN),
                  F.when(cleaned.startswith("-"), F.lit(float("-inf")))
                  .otherwise(F.lit(float("inf")))))


def finite_number(text) -> Column:
    """The value of finite number text, else NULL (NaN and infinities too,
    including digits too large for a double, such as 1e400)."""
    t = _col(text)
    value = F.regexp_replace(t, _STRIP, "").try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(text) -> Column:
    """The bigint value of sign-and-digits text, else NULL (12.5, abc, NULL)."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_PATTERN),
                  F.regexp_replace(t, _STRIP, "").try_cast("bigint"))
