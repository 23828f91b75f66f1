"""The steps-to-desk report and the projection it is built from.

``employee_report`` is a single ``select``: Spark keeps it in one
whole-stage-codegen stage with no shuffle, and column pruning narrows the
Parquet scan to the four columns it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from rosterflow.functions.numeric import scale_column
from rosterflow.functions.text import concat_columns

EMPLOYEE_COLUMNS = ("id", "first_name", "second_name", "floor")
REPORT_COLUMNS = ("id", "name", "steps_to_desk")


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str | Column]) -> DataFrame:
    """Keep, order and name the columns a report needs; one row out per row in.

    ``columns`` is either a list of names to keep in that order, or a mapping
    from output name to an input column name or expression.  Any other column
    is dropped; a missing input column raises ``AnalysisException``.
    """
    if isinstance(columns, Mapping):
        exprs = [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()]
    else:
        exprs = [F.col(c) for c in columns]
    return df.select(*exprs)


def _steps(df: DataFrame, floor: str, factor: int | float) -> Column:
    if floor not in df.columns:
        # let Spark report the missing column as an AnalysisException
        return scale_column(floor, factor)
    dtype = df.schema[floor].dataType
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        return scale_column(floor, factor, as_long=False)
    if isinstance(dtype, StringType):
        return scale_column(F.col(floor).cast("bigint"), factor)
    return scale_column(floor, factor)


def employee_report(df: DataFrame, steps_per_floor: int, keep: Sequence[str] = ()) -> DataFrame:
    """Derive ``id, name, steps_to_desk`` from employee rows.

    ``name`` joins ``first_name`` and ``second_name`` with one space, skipping
    NULL parts; ``steps_to_desk`` is ``floor * steps_per_floor`` as BIGINT for
    integral floors, NULL for a NULL floor, and an overflow fails the query.
    Rows, repeats and NULL ids are all kept; other columns are dropped,
    except ``keep`` columns, which lead the output (for lineage such as a
    source path and row number).
    """
    return df.select(
        *keep,
        F.col("id"),
        concat_columns("first_name", "second_name").alias("name"),
        _steps(df, "floor", steps_per_floor).alias("steps_to_desk"),
    )
