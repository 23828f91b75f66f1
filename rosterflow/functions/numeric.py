"""Arithmetic on columns with job parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_multiply(left: Column, right: Column, what: str = "product") -> Column:
    """Multiply two columns and fail the query if the product overflows.

    NULL in gives NULL out.  Overflow raises whatever the session's ANSI
    setting, so a wrapped value can never reach an output file.
    """
    product = F.try_multiply(left, right)
    return F.when(
        product.isNull() & left.isNotNull() & right.isNotNull(),
        F.raise_error(F.lit(f"ARITHMETIC_OVERFLOW: {what} does not fit its type")),
    ).otherwise(product)


def scale_column(column: str | Column, factor: int | float, *, as_long: bool = True) -> Column:
    """Multiply a numeric column by a job parameter bound as a literal.

    With an integer factor and ``as_long`` the column is widened to BIGINT
    first, so an INT column scales in 64 bits; a float factor gives DOUBLE.
    There is no offset: 0 stays 0 and negative values stay negative.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(factor, bool) or not isinstance(factor, (int, float)):
        raise TypeError(f"factor must be a number, got {factor!r}")
    if isinstance(factor, int) and as_long:
        return checked_multiply(c.cast("bigint"), F.lit(factor).cast("bigint"))
    return checked_multiply(c, F.lit(factor))
