"""The steps-to-desk report: golden rows, NULL rules, overflow and plan shape."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rosterflow.functions.text import concat_columns
from rosterflow.operators.report import employee_report, project_columns
from rosterflow.sources.seed import seed_rows
from tests.conftest import tables_dir
from tests.helpers import as_multiset

# The eight demo employee records and, below, their report at 21 steps per floor.
SEED = [
    {"id": 1, "first_name": "Dan", "second_name": "Germain", "floor": 1},
    {"id": 2, "first_name": "Dan", "second_name": "Sommerville", "floor": 1},
    {"id": 3, "first_name": "Alex", "second_name": "Ioannides", "floor": 2},
    {"id": 4, "first_name": "Ken", "second_name": "Lai", "floor": 2},
    {"id": 5, "first_name": "Stu", "second_name": "White", "floor": 3},
    {"id": 6, "first_name": "Mark", "second_name": "Sweeting", "floor": 3},
    {"id": 7, "first_name": "Phil", "second_name": "Bird", "floor": 4},
    {"id": 8, "first_name": "Kim", "second_name": "Suter", "floor": 4},
]
GOLDEN = [
    (1, "Dan Germain", 21), (2, "Dan Sommerville", 21), (3, "Alex Ioannides", 42), (4, "Ken Lai", 42),
    (5, "Stu White", 63), (6, "Mark Sweeting", 63), (7, "Phil Bird", 84), (8, "Kim Suter", 84),
]


def test_golden_report(spark):
    out = employee_report(seed_rows(spark, SEED), 21)
    assert out.columns == ["id", "name", "steps_to_desk"]
    assert dict((f.name, f.dataType.simpleString()) for f in out.schema.fields) == {
        "id": "bigint", "name": "string", "steps_to_desk": "bigint"}
    assert as_multiset(out.collect()) == as_multiset(GOLDEN)
    assert out.agg(F.avg("steps_to_desk")).first()[0] == 52.5


def test_keyword_order_does_not_swap_values(spark):
    rows = [{"floor": 2, "second_name": "B", "id": 9, "first_name": "A"}]
    assert seed_rows(spark, rows).first().asDict() == {"id": 9, "first_name": "A", "second_name": "B", "floor": 2}


def test_null_and_text_edge_cases(spark):
    # made-up names covering every NULL combination, empty text and non-ASCII text
    df = spark.createDataFrame(
        [(1, None, "q", 1), (2, "p", None, 0), (3, None, None, None), (4, "", "q", -2), (5, "Zoë", "李", 3),
         (5, "Zoë", "李", 3), (None, " a ", "b\t", 1)],
        "id bigint, first_name string, second_name string, floor bigint")
    got = employee_report(df, 21).collect()
    assert as_multiset(got) == as_multiset([
        (1, "q", 21), (2, "p", 0), (3, "", None), (4, " q", -42), (5, "Zoë 李", 63), (5, "Zoë 李", 63),
        (None, " a  b\t", 21)])


def test_extra_columns_dropped_and_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "a", "b", 2, "x")], "id bigint, first_name string, second_name string, "
                                                        "floor bigint, desk string")
    assert employee_report(df, 21).columns == ["id", "name", "steps_to_desk"]
    with pytest.raises(AnalysisException):
        employee_report(df.drop("floor"), 21).collect()
    with pytest.raises(AnalysisException):
        project_columns(df.drop("second_name"), ["id", "first_name", "second_name", "floor"]).collect()


def test_overflow_fails_the_query(spark):
    df = spark.createDataFrame([(1, "a", "b", 2**63 - 1)], "id bigint, first_name string, second_name string, "
                                                          "floor bigint")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        employee_report(df, 21).collect()


def test_overflow_fails_even_without_ansi(spark):
    df = spark.createDataFrame([(1, "a", "b", 2**62)], "id bigint, first_name string, second_name string, "
                                                      "floor bigint")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
            employee_report(df, 21).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_int_floor_scales_in_64_bits(spark):
    df = spark.createDataFrame([(1, "a", "b", 2**31 - 1)], "id bigint, first_name string, second_name string, "
                                                          "floor int")
    out = employee_report(df, 21)
    assert out.schema["steps_to_desk"].dataType.simpleString() == "bigint"
    assert out.first()["steps_to_desk"] == (2**31 - 1) * 21


def test_empty_table(spark):
    df = spark.createDataFrame([], "id bigint, first_name string, second_name string, floor bigint")
    assert employee_report(df, 21).count() == 0


def test_concat_skips_nulls_not_empties(spark):
    df = spark.createDataFrame([(None, "q"), ("", "q"), (None, None), ("a", "")], "a string, b string")
    assert [r[0] for r in df.select(concat_columns("a", "b")).collect()] == ["q", " q", "", "a "]


def test_report_plan_is_one_stage_over_four_columns(spark):
    staff = spark.read.parquet(f"{tables_dir('sf0.001')}/staff.parquet")
    plan = employee_report(staff, 21)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<id:bigint,first_name:string,second_name:string,floor:bigint>" in plan


def test_golden_report_with_schema(spark):
    from pyspark.testing import assertDataFrameEqual

    expected = spark.createDataFrame(GOLDEN, "id bigint, name string, steps_to_desk bigint")
    actual = employee_report(seed_rows(spark, SEED), 21)
    assertDataFrameEqual(actual, expected, checkRowOrder=False)
