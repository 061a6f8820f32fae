"""Small families of column expressions used across jobs: strings, arithmetic, recoding
and arrays. Each helper returns a DataFrame with the new columns added."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def string_columns(df: DataFrame, col: str, suffix: str = "s") -> DataFrame:
    """Upper case, length in characters, the value with a suffix, and a quoted label."""
    c = F.col(col)
    return df.withColumns(
        {
            f"{col}_upper": F.upper(c),
            f"{col}_length": F.char_length(c),
            f"{col}_suffixed": F.concat(c, F.lit(suffix)),
            f"{col}_label": F.format_string("'%s' (%d)", c, F.char_length(c)),
        }
    )


def arithmetic_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Sum, difference, negation, modulo, true and integer division (null on a zero
    divisor), absolute value and rounding.

    Integer division rounds down and the modulo has the divisor's sign, so
    ``int_div * b + mod = a``; both stay in integers, exact for any ``bigint``.
    """
    x, y = F.col(a), F.col(b)
    rest = F.when(y != 0, x % y)
    below = (rest != 0) & ((rest < 0) != (y < 0))  # cutting towards zero would round up
    return df.withColumns(
        {
            "add": x + y,
            "sub": x - y,
            "neg": -x,
            "mod": F.when(below, rest + y).otherwise(rest),
            "div": F.try_divide(x.cast("double"), y.cast("double")),
            "int_div": F.when(y != 0, F.expr(f"`{a}` div `{b}`") - below.cast("int")).cast("bigint"),
            "abs": F.abs(x),
            "round": F.round(x.cast("double") / F.when(y != 0, y), 2),
        }
    )


def recode(
    df: DataFrame,
    col: str,
    cases: Mapping[object, object],
    default: object = None,
    dtype: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Map listed values to replacements (``CASE WHEN``), keep or default the rest, then
    cast with ``try_cast`` so unreadable text becomes null rather than an error."""
    c = F.col(col)
    expr = None
    for value, out in cases.items():
        cond = c.isNull() if value is None else c == F.lit(value)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    rest = c if default is None else F.lit(default)
    expr = rest if expr is None else expr.otherwise(rest)
    if dtype:
        expr = expr.try_cast(dtype)
    return df.withColumn(name or col, expr)


def array_columns(df: DataFrame, col: str) -> DataFrame:
    """Size, sum and comma-joined text of an array column, and the range 1..size."""
    c = F.col(col)
    return df.withColumns(
        {
            f"{col}_size": F.size(c),
            f"{col}_sum": F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, v: acc + v),
            f"{col}_joined": F.array_join(c, ","),
            f"{col}_range": F.when(F.size(c) >= 1, F.sequence(F.lit(1), F.size(c))).otherwise(
                F.array().cast("array<int>")
            ),
        }
    )


def extract_fields(df: DataFrame, col: str, pattern: str, fields: list[str], flag: str = "matched") -> DataFrame:
    """Capture groups 1..n of ``pattern`` as columns ``fields``, with a match flag.

    Fields are null where the pattern does not match. Each group is one
    ``regexp_extract``; for many groups over large text see the single-pass log parser.
    """
    c = F.col(col)
    matched = c.rlike(pattern)
    return df.withColumns(
        {flag: F.coalesce(matched, F.lit(False)), **{f: F.when(matched, F.regexp_extract(c, pattern, i + 1)) for i, f in enumerate(fields)}}
    )
