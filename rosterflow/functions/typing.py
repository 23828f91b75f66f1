"""Choose and apply column types for text landed from spreadsheets.

Each candidate type has a strict textual *form*.  A column takes the first
type, in the order boolean, bigint, double, timestamp, whose form every
non-NULL value matches in full; otherwise it stays string.  Forms are regular
expressions evaluated by Spark (no Python on the rows), because Spark's own
casts are too lenient for the purpose: they accept ``'1'`` as a boolean,
``'007'`` as 7 and ``'1d'`` as 1.0.

Deciding the types needs one aggregate pass over the unpivoted columns; one
row per column reaches the driver.  Converting is a single ``select`` of casts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Candidate types in order of preference, with the full-match form of each.
TYPE_ORDER = ("boolean", "bigint", "double", "timestamp")
FORMS = {
    "boolean": r"^(?i:true|false)\z",
    "bigint": r"^-?(0|[1-9][0-9]*)\z",
    "double": r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}
SPARK_TYPES = {
    "boolean": "boolean",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}


def value_fits(value: Column, type_name: str) -> Column:
    """True when a non-NULL text value has the form of ``type_name``."""
    fits = value.rlike(FORMS[type_name])
    if type_name in ("bigint", "timestamp"):
        # the form alone admits 20-digit numbers and the 30th of February
        fits = fits & value.try_cast(SPARK_TYPES[type_name]).isNotNull()
    return fits


def convert(value: Column, type_name: str) -> Column:
    """Convert text to ``type_name``; values off the form become NULL."""
    if type_name == "string":
        return value
    if type_name == "boolean":
        return F.when(value_fits(value, "boolean"), F.lower(value) == F.lit("true"))
    fits = value_fits(value, type_name)
    return F.when(fits, value.try_cast(SPARK_TYPES[type_name]))


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if columns is None:
        return names
    wanted = list(columns)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return wanted


# Bits of a value's type mask: the forms it matches.  A bigint-form value
# also has the double form; NULL matches everything and sets the "no value"
# bit, so AND-ing the masks of a column leaves exactly the forms that every
# value matches, plus "no value" when the column holds none.
BITS = {"boolean": 1, "bigint": 2, "double": 4, "timestamp": 8}
NO_VALUE = 16


def type_mask(value: Column) -> Column:
    """Mask of the type forms a text value matches; ``''`` counts as NULL.

    A CASE chain tests the forms lazily, most values stopping after one or
    two regular expressions.
    """
    v = F.nullif(value, F.lit(""))
    return (F.when(v.isNull(), F.lit(NO_VALUE | sum(BITS.values())))
            .when(value_fits(v, "boolean"), F.lit(BITS["boolean"]))
            .when(value_fits(v, "bigint"), F.lit(BITS["bigint"] | BITS["double"]))
            .when(value_fits(v, "double"), F.lit(BITS["double"]))
            .when(value_fits(v, "timestamp"), F.lit(BITS["timestamp"]))
            .otherwise(F.lit(0)))


def type_from_mask(mask: Column) -> Column:
    """Type name from the AND of a column's masks: the first form all values match."""
    expr = F.when(mask.bitwiseAND(F.lit(NO_VALUE)) != 0, F.lit("string"))
    for t in TYPE_ORDER:
        expr = expr.when(mask.bitwiseAND(F.lit(BITS[t])) != 0, F.lit(t))
    return expr.otherwise(F.lit("string"))


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column): ``column_name, value``."""
    return df.unpivot([], [F.col(f"`{c}`").alias(c) for c in columns], "column_name", "value")


def decide_types(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, str]:
    """Return ``{column: type name}`` for text columns, from one aggregate pass.

    The columns are unpivoted and grouped by name, each group AND-ing the
    type masks of its values; partial aggregation keeps one small state per
    column and task, and one row per column reaches the driver.  Zero-length
    strings count as NULL; a column with no values stays string.
    """
    cols = _string_columns(df, columns)
    if not cols:
        return {}
    decided = (_long_form(df, cols).groupBy("column_name")
               .agg(type_from_mask(F.bit_and(type_mask(F.col("value")))).alias("t")).collect())
    found = {r["column_name"]: r["t"] for r in decided}
    return {c: found.get(c, "string") for c in cols}


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to decided types; other columns pass through unchanged."""
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in types:
            v = F.nullif(c, F.lit(""))
            out.append(convert(v, types[name]).cast(SPARK_TYPES[types[name]]).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def infer_types(df: DataFrame, columns: Iterable[str] | None = None,
                types: dict[str, str] | None = None) -> DataFrame:
    """Give each text column the narrowest type that all its values fit.

    Zero-length strings become NULL first.  ``types`` skips the inference
    pass for columns whose type is known in advance.  Other columns pass
    through.  The input is scanned twice (decide, then convert); persist or
    checkpoint an expensive input first.
    """
    decided = dict(types or {})
    todo = [c for c in _string_columns(df, columns) if c not in decided]
    if todo:
        decided.update(decide_types(df, todo))
    return apply_types(df, decided)


def column_type_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Profile text columns: chosen type and counts of filled, empty and NULL values.

    One output row per column, also for an empty table: ``column_name,
    inferred_type, filled, empty, nulls``.  The columns are unpivoted and
    grouped by name inside Spark, one aggregate with a partial step per
    task.  One marker row per column (a NULL that is not counted) makes
    every column appear.
    """
    cols = _string_columns(df, columns)
    rows = _long_form(df, cols).withColumn("_counted", F.lit(True))
    markers = (df.sparkSession.range(1)
               .select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
               .select("column_name", F.lit(None).cast("string").alias("value"), F.lit(False).alias("_counted")))
    v, counted = F.col("value"), F.col("_counted")
    return rows.unionByName(markers).groupBy("column_name").agg(
        type_from_mask(F.bit_and(type_mask(v))).alias("inferred_type"),
        F.count_if(counted & v.isNotNull() & (F.length(v) > 0)).cast("bigint").alias("filled"),
        F.count_if(counted & (v == F.lit(""))).cast("bigint").alias("empty"),
        F.count_if(counted & v.isNull()).cast("bigint").alias("nulls"),
    )
