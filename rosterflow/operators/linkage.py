"""Linking landed sheet rows without a usable employee id to employees by name."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.typing import convert
from rosterflow.workspace import stored

MAX_EDITS = 2
# How far a name part can move, for each difference in length, if all edits before and after it are to stay in reach.
SHIFTS = [(longer, shift) for longer in range(-MAX_EDITS, MAX_EDITS + 1) for shift in range(-MAX_EDITS, MAX_EDITS + 1)
          if abs(shift) + abs(longer - shift) <= MAX_EDITS]


def comparable_name(df: DataFrame) -> Column:
    """The full name of a row, without regard to letter case, composition of accents and kind of white space."""
    # Spark has no function for Unicode normal forms; defined here, so that it travels to workers without the package
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        from unicodedata import normalize
        return names.map(lambda name: normalize("NFC", " ".join(normalize("NFC", name).lower().split())))

    return plain(F.concat_ws(" ", df["first_name"], df["second_name"]))


def _part_key(name: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Hash of the text where a name of ``length`` has its ``part``, moved by ``shift``; NULL outside the name."""
    parts = MAX_EDITS + 1
    begin, end = F.floor(length * part / parts), F.floor(length * (part + 1) / parts)
    inside = (length > 0) & (begin + shift >= 0) & (end + shift <= F.length(name))
    text = name.substr((begin + shift + 1).cast("int"), (end - begin).cast("int"))
    return F.when(inside, F.xxhash64(length, F.lit(part), text))


def nearest_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``name`` of ``wanted``, the ``known`` names at the smallest distance, if that is at most two edits.

    Both tables hold distinct names; ``known`` has the number of ``ids`` of a
    name and one ``id``.  Output: ``name, distance, candidates, id``.

    A name cut into three parts keeps one of them whole under two edits, so
    only names that share a part at about the same place are compared.  Names
    that are known as they stand are matched by equality alone.
    """
    same = wanted.join(known, "name").select("name", F.lit(0).alias("distance"), F.col("ids").alias("candidates"), "id")
    keys = F.array(*[_part_key(F.col("name"), F.length("name") - longer, part, shift)
                     for longer, shift in SHIFTS for part in range(MAX_EDITS + 1)])
    asked = (wanted.join(known, "name", "left_anti")
             .select("name", F.explode(F.array_distinct(F.array_compact(keys))).alias("part")))
    parts = F.array(*[_part_key(F.col("name"), F.length("name"), part) for part in range(MAX_EDITS + 1)])
    offered = known.select(F.col("name").alias("other"), "ids", "id", F.explode(parts).alias("part"))
    near = (asked.join(offered, "part")
            .withColumn("distance", F.levenshtein("name", "other", MAX_EDITS)).where("distance >= 0")
            .groupBy("name", "other").agg(*[F.first(c).alias(c) for c in ("distance", "ids", "id")])
            .groupBy("name", "distance").agg(F.sum("ids").alias("candidates"), F.min("id").alias("id"))
            .groupBy("name").agg(F.min(F.struct("distance", "candidates", "id")).alias("best")))
    return same.unionByName(near.select("name", "best.*"))


def unlinked_rows_matched(staff: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sheet rows without a valid id, with the employee of the same or nearly the same name.

    An employee's name is that of the latest export row.  Output:
    ``sheet_path, row_number``, the number of ``candidates`` at the smallest
    ``distance`` (at most two edits), and the ``id`` if there is exactly one.
    Rows without a name have no candidates; copies of a row count once.
    """
    latest = (staff.where("id IS NOT NULL").groupBy("id")
              .agg(F.max(F.struct("exported_at", "source_file", "first_name", "second_name")).alias("row"))
              .select("id", "row.*"))
    known = (latest.select("id", comparable_name(latest).alias("name")).where("name != ''")
             .groupBy("name").agg(F.count("*").alias("ids"), F.min("id").alias("id")))
    rows = sheets.where(convert(F.col("id"), "bigint").isNull()).dropDuplicates(["sheet_path", "row_number"])
    rows = rows.select("sheet_path", "row_number", comparable_name(rows).alias("name"))
    # the names are read several times, so they are worked out once
    rows = stored(rows, "unlinked_rows")
    found = nearest_names(rows.select("name").where("name != ''").distinct(), stored(known, "employee_names"))
    return rows.join(found, "name", "left").select(
        "sheet_path", "row_number", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "distance",
        F.when(F.col("candidates") == 1, F.col("id")).alias("id"))
