"""Employee tables built from several sources: the merged master table and each employee's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.numeric import scale_column
from rosterflow.functions.text import concat_columns, empty_to_null
from rosterflow.functions.typing import convert
from rosterflow.workspace import stored

STATE = ("first_name", "second_name", "floor", "desk", "dept")
# Rows of an id that one task sorts; ids with more are worked on by the day.
ROWS_PER_ID = 100_000


def employee_master(staff: DataFrame, sheets: DataFrame, steps_per_floor: int) -> DataFrame:
    """One row per employee id found in the staff exports, the roster sheets or both.

    Names and floor come from the latest export row, even if NULL, and from
    the sheets only for ids without one.  ``start_date``, ``active`` and
    ``badge`` come from the last sheet row.  Sheet values that do not fit
    their type become NULL; sheet rows without a valid id are left out.
    Both sides are reduced to one row per id before they are joined.
    """
    exported = (staff.where("id IS NOT NULL").groupBy("id")
                .agg(F.max(F.struct("exported_at", "source_file", "first_name", "second_name", "floor")).alias("staff")))
    cells = empty_to_null(sheets)
    whole_floor = F.regexp_replace("floor", r"\.0+\z", "")
    landed = (cells.select(convert(F.col("id"), "bigint").alias("id"), F.struct(
                  "sheet_path", "row_number", "first_name", "second_name", convert(whole_floor, "bigint").alias("floor"),
                  convert(F.col("start_date"), "timestamp").alias("start_date"),
                  convert(F.col("active"), "boolean").alias("active"), "badge").alias("sheet"))
              .where("id IS NOT NULL").groupBy("id").agg(F.max("sheet").alias("sheet")))

    def known(field: str) -> Column:
        return F.when(F.col("staff").isNotNull(), F.col(f"staff.{field}")).otherwise(F.col(f"sheet.{field}"))

    return exported.join(landed, "id", "full").select(
        "id", concat_columns(known("first_name"), known("second_name")).alias("name"),
        scale_column(known("floor"), steps_per_floor).alias("steps_to_desk"),
        "sheet.start_date", "sheet.active", "sheet.badge",
        F.when(F.col("sheet").isNull(), "staff").when(F.col("staff").isNull(), "sheet").otherwise("both").alias("source"))


def employee_history(staff: DataFrame) -> DataFrame:
    """The periods in which an employee's names, floor, desk and department stayed the same.

    One row per period with ``valid_from`` and ``valid_to``, the start of the
    next period (NULL for the last).  Of several rows exported at the same
    time, the one with the greatest source file and values counts.  Repeats
    and late rows change nothing, whatever order they arrive in.
    """
    staff = staff.where("id IS NOT NULL")
    crowded = _crowded_ids(staff)
    if crowded is None:
        return _periods(staff)
    return _periods(staff.join(crowded, "id", "left_anti")).unionByName(
        _periods_by_day(staff.join(crowded, "id", "left_semi")))


def _crowded_ids(rows: DataFrame) -> DataFrame | None:
    """The ``id`` of more than ``ROWS_PER_ID`` rows, few enough to broadcast; None if there is none."""
    ids = stored(rows.groupBy("id").count().where(F.col("count") > ROWS_PER_ID).select("id"), "crowded-ids")
    return None if ids.isEmpty() else F.broadcast(ids)


def _states(staff: DataFrame) -> DataFrame:
    """The one ``state`` of each ``id`` and time of export (``valid_from``)."""
    return (staff.groupBy("id", F.col("exported_at").alias("valid_from")).agg(F.max(F.struct("source_file", *STATE)).alias("latest"))
            .select("id", "valid_from", F.struct(*[F.col(f"latest.{c}") for c in STATE]).alias("state")))


def _periods(staff: DataFrame) -> DataFrame:
    """``employee_history`` with each id in one task; the rows are shuffled once."""
    in_order = Window.partitionBy("id").orderBy("valid_from")
    changed = (_states(staff.select("id", "exported_at", "source_file", *STATE).repartition("id"))
               .withColumn("before", F.lag("state").over(in_order)).where(~F.col("before").eqNullSafe(F.col("state"))))
    return changed.select("id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "state.*")


def _periods_by_day(staff: DataFrame) -> DataFrame:
    """``employee_history`` with each id spread over many tasks."""
    states = stored(_states(staff), "employee-states")
    before = _neighbour(states, "state", -1)
    periods = stored(before.where(~F.col("neighbour").eqNullSafe(F.col("state"))).drop("neighbour"), "employee-periods")
    following = _neighbour(periods.withColumn("start", F.col("valid_from")), "start", 1)
    return following.select("id", "valid_from", F.col("neighbour").alias("valid_to"), "state.*")


def states_at(staff: DataFrame, moments: DataFrame) -> DataFrame:
    """The distinct ``moments`` (``id``, ``at``) with the employee's ``state`` then, NULL if there was none yet.

    The state is the last row exported until then, with its ``exported_at``;
    of several rows at the same time, the one with the greatest source file
    and values.  As a shared id can hold a large part of all rows, they are
    searched within a day, and only each day's last state across days.
    """
    exported = staff.where("id IS NOT NULL").groupBy("id", F.col("exported_at").alias("at")).agg(
        F.max(F.struct("exported_at", "source_file", *STATE)).alias("state"))
    asked = moments.select("id", "at").distinct()
    rows = stored(exported.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).withColumn("day", F.to_date("at")), "states-and-moments")
    earlier_days = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("id", "day").agg(F.max("state").alias("last")).select(
        "id", "day", F.max("last").over(earlier_days).alias("before"))
    until_then = Window.partitionBy("id", "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("within", F.max("state").over(until_then)).where("asked").join(days, ["id", "day"])
            .select("id", "at", F.coalesce("within", "before").alias("state")))


def published_rows_checked(snapshots: DataFrame, staff: DataFrame, steps_per_floor: int) -> DataFrame:
    """Every published report row beside the employee's state at its publication, with a verdict.

    Adds ``valid_exported_at``, ``valid_name``, ``valid_steps`` and
    ``verdict``: ``right``, ``wrong``, or ``unknown`` for an employee not
    exported until then.
    """
    staff = staff.where("id IS NOT NULL").select("id", "exported_at", "source_file", *STATE)
    crowded = _crowded_ids(staff.select("id").unionByName(snapshots.select("id")))
    if crowded is None:
        found = _with_states(snapshots, staff)
    else:
        found = _with_states(snapshots.join(crowded, "id", "left_anti"), staff.join(crowded, "id", "left_anti")).unionByName(
            _with_states_by_day(snapshots.join(crowded, "id", "left_semi"), staff.join(crowded, "id", "left_semi")))
    known = F.col("state").isNotNull()
    name = F.when(known, concat_columns(F.col("state.first_name"), F.col("state.second_name")))
    same = F.col("name").eqNullSafe(F.col("valid_name")) & F.col("steps_to_desk").eqNullSafe(F.col("valid_steps"))
    return (found.select(*snapshots.columns, "state", F.col("state.exported_at").alias("valid_exported_at"),
                         name.alias("valid_name"), scale_column(F.col("state.floor"), steps_per_floor).alias("valid_steps"))
            .withColumn("verdict", F.when(~known, "unknown").when(same, "right").otherwise("wrong")).drop("state"))


def _with_states(snapshots: DataFrame, staff: DataFrame) -> DataFrame:
    """Published rows with the ``state`` of their time, each id in one task; all rows are shuffled once."""
    states = staff.select("id", F.col("exported_at").alias("at"), F.struct("exported_at", "source_file", *STATE).alias("state"))
    published = snapshots.select("id", F.col("published_at").alias("at"), F.struct(*snapshots.columns).alias("published"))
    # a state exported at the very time of publication counts, so it comes first
    until_then = Window.partitionBy("id").orderBy("at", F.col("published").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (states.unionByName(published, allowMissingColumns=True).withColumn("state", F.max("state").over(until_then))
            .where("published IS NOT NULL").select("published.*", "state"))


def _with_states_by_day(snapshots: DataFrame, staff: DataFrame) -> DataFrame:
    """Published rows with the ``state`` of their time, each id spread over many tasks."""
    found = states_at(staff, snapshots.select("id", F.col("published_at").alias("at"))).withColumnRenamed("at", "published_at")
    return snapshots.join(found, ["id", "published_at"], "left").select(*[snapshots[c] for c in snapshots.columns], "state")


def daily_headcount(staff: DataFrame, gone_after: int = 90) -> DataFrame:
    """Employees by department (``dept``, NULL is one of its own) for every day from the first to the last export.

    An employee counts where the last export until the end of the day has
    them, for ``gone_after`` days, as exports do not mark leavers.  Each row
    becomes a start and an end, and running sums over a full calendar give the
    days between, also those without an export.  The time of export tells the
    last row, so names and desks are read only for employees exported at one
    time in several departments.
    """
    span = staff.agg(F.to_date(F.min("exported_at")).alias("first"), F.to_date(F.max("exported_at")).alias("last")).first()
    latest = staff.where("id IS NOT NULL").groupBy("id", F.to_date("exported_at").alias("day"), "dept").agg(
        F.max("exported_at").alias("exported_at"))
    in_order = Window.partitionBy("id").orderBy("exported_at")
    stays = (latest.select("id", "dept", "exported_at", F.lag("exported_at").over(in_order).alias("before"),
                           F.to_date(F.lead("exported_at").over(in_order)).alias("following"))
             .withColumn("day", F.to_date("exported_at")).where(~F.col("following").eqNullSafe(F.col("day")))
             .withColumn("until", F.least("following", F.date_add("day", gone_after))))
    tied = F.col("before").eqNullSafe(F.col("exported_at"))
    changes = stored(
        stays.select(F.when(~tied, F.col("dept")).alias("dept"), F.when(tied, F.col("id")).alias("tied_id"),
                     F.when(tied, F.col("exported_at")).alias("tied_at"),
                     F.inline(F.array(F.struct("day", F.lit(1).alias("change")),
                                      F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
        .groupBy("dept", "tied_id", "tied_at", "day").agg(F.sum("change").alias("change")), "headcount-changes")
    known = changes.where("tied_id IS NULL").select("dept", "day", "change")
    unsettled = changes.where("tied_id IS NOT NULL").drop("dept")
    if not unsettled.isEmpty():
        known = known.unionByName(_with_departments(unsettled, staff))
    calendar = staff.select("dept").distinct().select(
        "dept", F.explode(F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))).alias("day"),
        F.lit(0).alias("change"))
    so_far = Window.partitionBy("dept").orderBy("day")
    return (calendar.unionByName(known).groupBy("dept", "day").agg(F.sum("change").alias("change"))
            .select("day", "dept", F.sum("change").over(so_far).alias("employees")).where(F.col("day") <= F.lit(span["last"])))


def _with_departments(changes: DataFrame, staff: DataFrame) -> DataFrame:
    """``changes`` with the ``dept`` of the greatest row that ``tied_id`` has at ``tied_at``."""
    return (staff.join(changes, F.expr("id = tied_id AND exported_at <=> tied_at")).groupBy("tied_id", "tied_at", "day", "change")
            .agg(F.max(F.struct("source_file", *STATE))["dept"].alias("dept")).select("dept", "day", "change"))


def _neighbour(rows: DataFrame, value: str, step: int) -> DataFrame:
    """``rows`` with the ``value`` (never NULL) of the id's row before (-1) or after (1) as ``neighbour``.

    A shared id can hold a large part of all rows, so rows are compared
    within a day; only each day's last or first value is compared across days.
    """
    rows = rows.withColumn("day", F.to_date("valid_from"))
    edge = F.max_by(value, "valid_from") if step < 0 else F.min_by(value, "valid_from")
    days = rows.groupBy("id", "day").agg(edge.alias("edge")).select(
        "id", "day", F.lag("edge", -step).over(Window.partitionBy("id").orderBy("day")).alias("beyond"))
    within = F.lag(value, -step).over(Window.partitionBy("id", "day").orderBy("valid_from"))
    return (rows.withColumn("within", within).join(days, ["id", "day"])
            .withColumn("neighbour", F.coalesce("within", "beyond")).drop("within", "beyond", "day"))
