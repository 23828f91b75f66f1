"""The current roster: one row per employee from many overlapping daily exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("exported_at", "source_file")


def current_roster(staff: DataFrame, key: str = "id", order: Sequence[str] = ORDER) -> DataFrame:
    """The latest row of each employee across all exports.

    Exports overlap and arrive late (a row can be exported weeks after a
    newer one), and the same id carries different names and floors over
    time.  For each non-NULL ``key`` the row with the greatest ``order``
    values wins (by default ``exported_at``, then ``source_file``); any
    remaining tie goes to the greatest row by its other columns, so the
    result never depends on the input order.

    The winner is picked with ``max`` over a struct: a hash aggregate whose
    partial step runs before the shuffle, so a shared placeholder id holding
    a large share of all rows is reduced to one state per task instead of
    one enormous group.
    """
    rest = [c for c in staff.columns if c != key and c not in order]
    latest = (staff.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(*order, *rest)).alias("_latest")))
    return latest.select(key, *[F.col("_latest")[c].alias(c) for c in staff.columns if c != key])
