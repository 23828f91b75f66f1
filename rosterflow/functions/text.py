"""Text columns: display names and empty-value cleaning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_columns(*columns: str | Column, sep: str = " ") -> Column:
    """Join text columns with ``sep``, skipping NULL parts.

    ``(NULL, 'q')`` gives ``'q'``, ``('', 'q')`` gives ``' q'`` and all-NULL
    gives ``''``.  Text is not trimmed or normalised.  Unlike ``concat`` and
    ``||``, a NULL part does not make the whole result NULL.
    """
    return F.concat_ws(sep, *[_as_column(c) for c in columns])


def empty_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn zero-length strings into NULL in string columns of ``df``.

    Only ``''`` changes: whitespace-only values, NULLs and non-string columns
    pass through.  ``columns`` limits the change; by default every string
    column is cleaned.  Column order and names are kept; one select, no
    shuffle.
    """
    wanted = None if columns is None else set(columns)
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType) and (wanted is None or field.name in wanted):
            out.append(F.nullif(c, F.lit("")).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
