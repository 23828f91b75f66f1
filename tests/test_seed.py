"""Seed records: strict binding by key name, reasons for rejects, fan-out ids."""

from __future__ import annotations

from rosterflow.sources.seed import bind_seed_records, seed_quarantine, seed_table
from tests.helpers import as_multiset

# made-up payloads covering each binding rule
PAYLOADS = [
    (1, '{"id": 5, "first_name": "Ann", "second_name": "Lee", "floor": 2}'),
    (2, '{"floor": 3, "second_name": "B", "first_name": "A", "id": 6}'),
    (3, '{"id": 7, "first_name": null, "second_name": "\\u00e9t\\u00e9", "floor": null}'),
    (4, '{"id": 8, "first_name": "  pad ", "floor": 1}'),
    (5, '{"id": 9, "first_name": "x", "second_name": "y", "floor": 1, "desk": "F1"}'),
    (6, '{"id": 10, "first_name": "x", "second_name": "y", "floor": "4"}'),
    (7, '{"id": 11, "first_name": 12, "second_name": "y", "floor": 4}'),
    (8, '{"id": 12, "first_name": "x", "second_name": "y", "floor": 2.5}'),
    (9, '{"id": 13, "first_name": "x", "sec'),
    (10, '[1, 2]'),
    (11, '"text"'),
    (12, '{"id": 99999999999999999999, "floor": 1}'),
    (13, '{"id": null, "first_name": "n", "second_name": "m", "floor": 0}'),
    (14, '{"id": 1000, "first_name": true, "floor": 1}'),
]


def _records(spark):
    return spark.createDataFrame(PAYLOADS, "record_id bigint, payload string")


def test_binding_by_key_name(spark):
    bound = {r["record_id"]: r for r in bind_seed_records(_records(spark)).collect()}
    assert (bound[2]["id"], bound[2]["first_name"], bound[2]["second_name"], bound[2]["floor"]) == (6, "A", "B", 3)
    assert (bound[3]["first_name"], bound[3]["second_name"], bound[3]["floor"]) == (None, "été", None)
    assert (bound[4]["first_name"], bound[4]["second_name"]) == ("  pad ", None)
    assert bound[5]["reason"] is None and bound[13]["id"] is None and bound[13]["reason"] is None


def test_quarantine_reasons(spark):
    got = seed_quarantine(_records(spark)).collect()
    assert as_multiset(got) == as_multiset([
        (6, "wrong_type"), (7, "wrong_type"), (8, "wrong_type"), (9, "not_json_object"),
        (10, "not_json_object"), (11, "not_json_object"), (12, "wrong_type"), (14, "wrong_type")])


def test_fan_out_offsets_ids_by_kept_count(spark):
    out = seed_table(_records(spark), copies=3)
    rows = out.collect()
    kept = 6  # records 1-5 and 13 bind
    assert len(rows) == kept * 3
    by_key = {(r["record_id"], r["copy"]): r for r in rows}
    assert by_key[(1, 0)]["id"] == 5 and by_key[(1, 2)]["id"] == 5 + 2 * kept
    assert by_key[(13, 1)]["id"] is None
    assert out.schema.simpleString() == ("struct<record_id:bigint,copy:int,id:bigint,first_name:string,"
                                         "second_name:string,floor:bigint>")


def test_single_copy_needs_no_count(spark):
    out = seed_table(_records(spark), copies=1)
    assert "Subquery" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.count() == 6


def test_payload_is_parsed_once(spark):
    from rosterflow.sources.seed import seed_employees

    plan = seed_employees(_records(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_large_fan_out_is_complete_and_spread(spark):
    from pyspark.sql import functions as F

    out = seed_table(_records(spark), copies=5000)
    stats = out.agg(F.count("*").alias("n"), F.count_distinct("record_id", "copy").alias("pairs"),
                    F.min("copy").alias("lo"), F.max("copy").alias("hi")).first()
    assert (stats.n, stats.pairs, stats.lo, stats.hi) == (6 * 5000, 6 * 5000, 0, 4999)
    ids = out.where(F.col("record_id") == 1).agg(F.min("id"), F.max("id")).first()
    assert tuple(ids) == (5, 5 + 4999 * 6)
    assert out.rdd.getNumPartitions() > 1


def test_left_out_records_are_listed(spark, scratch):
    out = seed_table(_records(spark), copies=2, rejected_path=f"{scratch}/rejected")
    assert out.count() == 12
    listed = {r.record_id: r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert listed == {6: "wrong_type", 7: "wrong_type", 8: "wrong_type", 9: "not_json_object",
                      10: "not_json_object", 11: "not_json_object", 12: "wrong_type", 14: "wrong_type"}


def test_repeated_key_is_set_aside(spark):
    # made-up payload that names the id twice
    records = spark.createDataFrame([(1, '{"id": 1, "id": 2, "floor": 3}')], "record_id bigint, payload string")
    assert [tuple(r) for r in seed_quarantine(records).collect()] == [(1, "not_json_object")]
