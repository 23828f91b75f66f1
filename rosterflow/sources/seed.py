"""Keyword seed records: bind JSON payloads to the employee schema.

A payload binds only if it is a JSON object whose ``id`` and ``floor`` are
JSON integers (within 64 bits) or null and whose ``first_name`` and
``second_name`` are strings or null.  Values bind by key name, so keys in any
order land in the right column; a missing key gives NULL and extra keys are
ignored.  Anything else is set aside with a reason instead of being coerced,
so seeding never swaps or silently alters values.

Parsing uses Spark's VARIANT type: ``try_parse_json`` rejects malformed text
and ``schema_of_variant`` reports the JSON kind of each value, all inside
the JVM.  A payload that repeats a key is ambiguous and is set aside as
``not_json_object`` (unless the session allows duplicate keys in VARIANT
parsing), rather than silently binding one of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.layout import task_slots

EMPLOYEE_SCHEMA = "id bigint, first_name string, second_name string, floor bigint"
# JSON kind each known key may hold besides null
KEY_KINDS = {"id": "BIGINT", "first_name": "STRING", "second_name": "STRING", "floor": "BIGINT"}


def bind_seed_records(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the bound employee columns and a ``reason`` to every record.

    ``reason`` is NULL for records that bind, ``'not_json_object'`` when the
    payload is not a JSON object and ``'wrong_type'`` when a known key holds
    a value of the wrong kind.  The employee columns are NULL unless the
    record binds.  One row per record, no shuffle.

    The payload is parsed once: the parsed document and the kind of each
    key are separate projections, which Catalyst keeps apart rather than
    copying the parse into every expression that reads it.
    """
    parsed = records.select("*", F.try_parse_json(F.col(payload)).alias("_doc"))
    doc = F.col("_doc")
    probed = parsed.select(
        "*",
        F.schema_of_variant(doc).alias("_shape"),
        *[F.schema_of_variant(F.try_variant_get(doc, f"$.{key}", "variant")).alias(f"_kind_{key}")
          for key in KEY_KINDS],
    )
    is_object = F.coalesce(F.col("_shape").startswith("OBJECT<"), F.lit(False))
    kinds_ok = F.lit(True)
    for key, kind in KEY_KINDS.items():
        k = F.col(f"_kind_{key}")
        kinds_ok = kinds_ok & (k.isNull() | k.isin(kind, "VOID"))
    reason = F.when(~is_object, F.lit("not_json_object")).when(~kinds_ok, F.lit("wrong_type"))
    judged = probed.select(*records.columns, "_doc", reason.alias("reason"))
    bound = [F.when(F.col("reason").isNull(),
                    F.try_variant_get(doc, f"$.{key}", "bigint" if kind == "BIGINT" else "string")).alias(key)
             for key, kind in KEY_KINDS.items()]
    return judged.select(*records.columns, *bound, "reason")


def _rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Emitted by a generator instead of a filter: Catalyst pushes a filter
    below the projections it reads and would repeat the JSON parse inside
    the predicate, while a generator keeps the parse single.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))


def seed_quarantine(records: DataFrame, payload: str = "payload", key: str = "record_id") -> DataFrame:
    """Records whose payload does not bind, with ``key`` and ``reason``."""
    bound = bind_seed_records(records, payload)
    return _rows_where(bound, F.col("reason").isNotNull(), [key, "reason"])


def seed_employees(records: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Employee rows (``id, first_name, second_name, floor``) of the records that bind."""
    bound = bind_seed_records(records, payload)
    return _rows_where(bound, F.col("reason").isNull(), [*keep, "id", "first_name", "second_name", "floor"])


# Copies generated from one (record, chunk) row.
FANOUT_CHUNK = 1024


def _fan_out(kept: DataFrame, copies: int) -> DataFrame:
    """``kept`` with a ``copy`` column 0..copies-1, generated inside the tasks.

    Each record is first exploded into chunks; these small (record, chunk)
    rows are spread round-robin over the task slots, and each chunk's copies
    are generated where it landed.  So every task writes a share of the
    output, not just the few that read the seed records.
    """
    chunks = -(-copies // FANOUT_CHUNK)
    pieces = (kept.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
              .repartition(task_slots(kept.sparkSession)))
    first = F.col("_chunk") * F.lit(FANOUT_CHUNK)
    last = F.least(first + F.lit(FANOUT_CHUNK), F.lit(copies)) - F.lit(1)
    return pieces.withColumn("copy", F.explode(F.sequence(first, last))).drop("_chunk")


def seed_table(records: DataFrame, copies: int = 1, payload: str = "payload",
               key: str = "record_id", rejected_path: str | None = None) -> DataFrame:
    """Typed employee table from seed records, fanned out to ``copies`` copies.

    With N binding records, copy ``c`` of a record gets ``id + c * N`` (NULL
    stays NULL), so copies never collide with the originals.  Output:
    ``key, copy, id, first_name, second_name, floor``.  Copies are generated
    inside the tasks (see ``_fan_out``): no join, and a large fan-out is
    spread over all task slots.  N comes from a scalar subquery that Spark
    runs as one small aggregate.  With ``rejected_path`` the records left
    out are written there as Parquet (``key, reason``), replacing what was
    there, so none disappears unnoticed.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    if rejected_path is not None:
        seed_quarantine(records, payload, key).write.mode("overwrite").parquet(rejected_path)
    kept = seed_employees(records, payload, keep=(key,))
    fanned = _fan_out(kept, copies)
    if copies > 1:
        n = kept.select(F.count(F.lit(1))).scalar()
        new_id = F.col("id") + F.col("copy").cast("bigint") * n
    else:
        new_id = F.col("id")
    return fanned.select(key, F.col("copy").cast("int").alias("copy"), new_id.alias("id"),
                         "first_name", "second_name", "floor")


def seed_rows(spark, rows: list[dict], schema: str = EMPLOYEE_SCHEMA) -> DataFrame:
    """A small typed table from keyword rows (dicts), bound by key name.

    Unlike ``Row`` objects, which bind by position, dicts with keys in any
    order land in the right columns; missing keys give NULL.
    """
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
