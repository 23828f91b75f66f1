"""Reference SQL for the named queries, in DuckDB's dialect.

Each statement states what a query returns over the tables registered as
views under their own names.  Tests run the query on Spark and the SQL on
DuckDB and compare the results as multisets.  Queries whose result depends
on decoding workbook bytes have no entry here; they are tested against
workbooks built in the tests.
"""

# The steps-to-desk report at a factor of 21 and of 20.
REPORT_21 = """
SELECT id, concat_ws(' ', first_name, second_name) AS name,
       CAST(floor AS BIGINT) * 21 AS steps_to_desk
FROM staff
"""
REPORT_20 = REPORT_21.replace("* 21", "* 20")

# The snapshot with the largest id.
LATEST_SNAPSHOT = """
SELECT id, name, steps_to_desk FROM report_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM report_snapshots)
"""

# Check rows of an actual and an expected report (names and counts of columns are fixed at 3).
CHECKS = """
WITH a AS (SELECT count(*) AS n, avg(steps_to_desk) AS m FROM ({actual})),
     e AS (SELECT count(*) AS n, avg(steps_to_desk) AS m FROM ({expected}))
SELECT 'column_count' AS check_name, 3.0::DOUBLE AS actual, 3.0::DOUBLE AS expected, true AS passed
UNION ALL
SELECT 'row_count', a.n::DOUBLE, e.n::DOUBLE, a.n = e.n FROM a, e
UNION ALL
SELECT 'mean:steps_to_desk', a.m::DOUBLE, e.m::DOUBLE,
       (a.m IS NULL AND e.m IS NULL) OR coalesce(abs(a.m - e.m) <= 1e-9 * greatest(abs(a.m), abs(e.m)), false)
FROM a, e
UNION ALL
SELECT 'unexpected_columns', 0.0::DOUBLE, 0.0::DOUBLE, true
"""

# Starter records whose payload binds to the employee schema, with bound values.
SEED_BOUND = """
SELECT record_id,
       CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
       json_extract_string(payload, '$.first_name') AS first_name,
       json_extract_string(payload, '$.second_name') AS second_name,
       CAST(json_extract(payload, '$.floor') AS BIGINT) AS floor
FROM starter_records
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND coalesce(json_type(payload, '$.id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(payload, '$.floor'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(json_type(payload, '$.first_name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(payload, '$.second_name'), 'NULL') IN ('NULL', 'VARCHAR')
"""

SEED_TABLE = f"""
WITH kept AS ({SEED_BOUND}), n AS (SELECT count(*) AS n FROM kept)
SELECT record_id, c::INTEGER AS copy, id + c * n AS id, first_name, second_name, floor
FROM kept, n, range(3) t(c)
"""

# Full-match forms of the candidate types of landed text.
FORMS = {
    "boolean": "(?i)(true|false)",
    "bigint": "-?(0|[1-9][0-9]*)",
    "double": "-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?",
}
SHEET_COLUMNS = ("id", "first_name", "second_name", "floor", "start_date", "active", "badge", "rating")


def _profile_branch(col: str) -> str:
    v = f"nullif({col}, '')"
    fits = {t: f"bool_and({v} IS NULL OR regexp_full_match({v}, '{f}'))" for t, f in FORMS.items()}
    fits["bigint"] = f"bool_and({v} IS NULL OR (regexp_full_match({v}, '{FORMS['bigint']}') " \
                     f"AND TRY_CAST({v} AS BIGINT) IS NOT NULL))"
    return f"""
SELECT '{col}' AS column_name,
       CASE WHEN count({v}) = 0 THEN 'string'
            WHEN {fits['boolean']} THEN 'boolean'
            WHEN {fits['bigint']} THEN 'bigint'
            WHEN {fits['double']} THEN 'double'
            WHEN {fits['timestamp']} THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (WHERE length({col}) > 0) AS filled,
       count(*) FILTER (WHERE {col} = '') AS empty,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls
FROM staff_sheets"""


COLUMN_TYPE_PROFILE = "\nUNION ALL\n".join(_profile_branch(c) for c in SHEET_COLUMNS)

STAFF_ROW_COUNT = "SELECT count(*) AS row_count FROM staff"

MEAN_STEPS_TO_DESK = f"SELECT avg(steps_to_desk)::DOUBLE AS avg_steps_to_desk FROM ({REPORT_21})"

CHECKS_FACTOR_20_AGAINST_21 = CHECKS.format(actual=REPORT_20, expected=REPORT_21)

SNAPSHOT_SUMMARIES = """
        SELECT snapshot_id, max(published_at) AS published_at, count(*) AS row_count,
               avg(steps_to_desk)::DOUBLE AS avg_steps_to_desk
        FROM report_snapshots GROUP BY snapshot_id"""

CHECKS_AGAINST_EACH_SNAPSHOT = f"""
        WITH a AS (SELECT count(*) AS n, avg(steps_to_desk) AS m FROM ({REPORT_21})),
             e AS (SELECT snapshot_id, count(*) AS n, avg(steps_to_desk) AS m
                   FROM report_snapshots GROUP BY snapshot_id)
        SELECT snapshot_id, 'column_count' AS check_name, 3.0::DOUBLE AS actual, 3.0::DOUBLE AS expected,
               true AS passed FROM e
        UNION ALL
        SELECT snapshot_id, 'row_count', a.n::DOUBLE, e.n::DOUBLE, a.n = e.n FROM a, e
        UNION ALL
        SELECT snapshot_id, 'mean:steps_to_desk', a.m::DOUBLE, e.m::DOUBLE,
               (a.m IS NULL AND e.m IS NULL)
               OR coalesce(abs(a.m - e.m) <= 1e-9 * greatest(abs(a.m), abs(e.m)), false)
        FROM a, e
        UNION ALL
        SELECT snapshot_id, 'unexpected_columns', 0.0::DOUBLE, 0.0::DOUBLE, true FROM e"""

ROWS_DIFFERING_FROM_LATEST_SNAPSHOT = f"""
        WITH t AS (SELECT id, name, steps_to_desk, 1 AS a, 0 AS e FROM ({REPORT_21})
                   UNION ALL SELECT id, name, steps_to_desk, 0, 1 FROM ({LATEST_SNAPSHOT}))
        SELECT id, name, steps_to_desk, sum(a)::BIGINT AS actual_count, sum(e)::BIGINT AS expected_count
        FROM t GROUP BY id, name, steps_to_desk HAVING sum(a) <> sum(e)"""

LOSSLESS_ROUND_TRIP_COUNTS = """
        SELECT count(*) AS rows_in, count(*) AS rows_back, 0::BIGINT AS only_in_input,
               0::BIGINT AS only_in_output FROM staff"""

CONFIGURATION_ISSUES = """
        WITH c AS (SELECT *, count(DISTINCT job_name) OVER (PARTITION BY lower(trim(job_name))) AS spellings
                   FROM job_config),
             i AS (SELECT job_name, 'missing_factor' AS issue FROM c
                   WHERE steps_per_floor IS NULL AND sheet_name IS NULL
                   UNION ALL SELECT job_name, 'missing_input' FROM c WHERE input_path IS NULL
                   UNION ALL SELECT job_name, 'input_is_output' FROM c WHERE input_path = output_path
                   UNION ALL SELECT job_name, 'name_not_trimmed' FROM c WHERE job_name <> trim(job_name)
                   UNION ALL SELECT job_name, 'name_clash' FROM c WHERE spellings > 1)
        SELECT * FROM i"""

FANNED_OUT_SEED_REPORT = f"""
        SELECT record_id, copy, id, concat_ws(' ', first_name, second_name) AS name,
               floor * 21 AS steps_to_desk
        FROM ({SEED_TABLE})"""

UNBOUND_SEED_RECORDS = f"""
        SELECT record_id,
               CASE WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'not_json_object'
                    ELSE 'wrong_type' END AS reason
        FROM starter_records WHERE record_id NOT IN (SELECT record_id FROM ({SEED_BOUND}))"""

SEED_REPORT_21 = f"""
        SELECT id, concat_ws(' ', first_name, second_name) AS name, floor * 21 AS steps_to_desk
        FROM ({SEED_BOUND})"""

CHECKS_AGAINST_LATEST_SNAPSHOT = CHECKS.format(actual=REPORT_21, expected=LATEST_SNAPSHOT)

JOBS_TO_RESTART = """
        WITH r AS (SELECT DISTINCT * FROM job_runs),
             l AS (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC) AS k
                   FROM r)
        SELECT job_name, run_id, started_at, status, attempt, attempt + 1 AS next_attempt
        FROM l WHERE k = 1 AND (status IS DISTINCT FROM 'succeeded' OR ended_at IS NULL)"""

ELAPSED_SECONDS_PER_RUN = """
        SELECT DISTINCT run_id, job_name, attempt, status, started_at, ended_at,
               (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds
        FROM job_runs"""

STAFF_AS_STORED = "SELECT * FROM staff"

SHEET_ROWS_EMPTY_AS_NULL = """
        SELECT sheet_path, row_number, nullif(id, '') AS id, nullif(first_name, '') AS first_name,
               nullif(second_name, '') AS second_name, nullif(floor, '') AS floor,
               nullif(start_date, '') AS start_date, nullif(active, '') AS active,
               nullif(badge, '') AS badge, nullif(rating, '') AS rating
        FROM staff_sheets"""

SHEET_ROWS_TYPED = """
        SELECT sheet_path, row_number, CAST(nullif(id, '') AS BIGINT) AS id,
               nullif(first_name, '') AS first_name, nullif(second_name, '') AS second_name,
               CAST(nullif(floor, '') AS DOUBLE) AS floor,
               CAST(nullif(start_date, '') AS TIMESTAMP) AS start_date,
               lower(nullif(active, '')) = 'true' AS active, nullif(badge, '') AS badge,
               CAST(nullif(rating, '') AS DOUBLE) AS rating
        FROM staff_sheets"""

EMPLOYEE_COLUMNS_OF_STAFF = "SELECT id, first_name, second_name, floor FROM staff"

DISPLAY_NAMES = "SELECT id, concat_ws(' ', first_name, second_name) AS name FROM staff"

SCALED_FLOORS = "SELECT id, floor, floor * 21 AS scaled FROM staff"

LATEST_ROW_PER_EMPLOYEE = """
        SELECT id, first_name, second_name, floor, desk, dept, exported_at, source_file
        FROM (SELECT *, row_number() OVER (
                  PARTITION BY id
                  ORDER BY exported_at DESC, source_file DESC, first_name DESC NULLS LAST,
                           second_name DESC NULLS LAST, floor DESC NULLS LAST, desk DESC NULLS LAST,
                           dept DESC NULLS LAST) AS k
              FROM staff WHERE id IS NOT NULL)
        WHERE k = 1"""


# Staff rows and mean steps to desk of every department at a factor of 25.
STEPS_BY_DEPARTMENT = """
SELECT dept, count(*) AS staff_rows, avg(CAST(floor AS BIGINT) * 25) AS avg_steps_to_desk
FROM staff GROUP BY dept
"""

# For every day and department, the employees whose last row until the day's end is at most 90 days old.
DAILY_HEADCOUNT = """
WITH days AS (SELECT CAST(unnest(generate_series(CAST(min(exported_at) AS DATE), CAST(max(exported_at) AS DATE),
                                                 INTERVAL 1 DAY)) AS DATE) AS day FROM staff),
     last_rows AS (
    SELECT day, dept, exported_at FROM days JOIN staff ON id IS NOT NULL AND exported_at < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY exported_at DESC, source_file DESC,
        first_name DESC NULLS LAST, second_name DESC NULLS LAST, floor DESC NULLS LAST, desk DESC NULLS LAST,
        dept DESC NULLS LAST) = 1)
SELECT d.day, s.dept, count(r.day) AS employees
FROM days d CROSS JOIN (SELECT DISTINCT dept FROM staff) s
LEFT JOIN last_rows r ON r.day = d.day AND r.dept IS NOT DISTINCT FROM s.dept
     AND r.exported_at >= d.day + INTERVAL 1 DAY - INTERVAL 90 DAY
GROUP BY d.day, s.dept
"""

# Published rows beside the last staff row exported until then.
PUBLISHED_ROWS_CHECKED = """
WITH published AS (SELECT row_number() OVER () AS n, * FROM report_snapshots),
     found AS (
    SELECT p.*, s.id IS NOT NULL AS known, exported_at, CAST(floor AS BIGINT) * 21 AS valid_steps,
           concat_ws(' ', first_name, second_name) AS valid_name
    FROM published p LEFT JOIN staff s ON s.id = p.id AND exported_at <= published_at
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY exported_at DESC NULLS LAST, source_file DESC,
        first_name DESC NULLS LAST, second_name DESC NULLS LAST, floor DESC NULLS LAST, desk DESC NULLS LAST,
        dept DESC NULLS LAST) = 1)
SELECT snapshot_id, published_at, id, name, steps_to_desk, exported_at AS valid_exported_at,
       CASE WHEN known THEN valid_name END AS valid_name, valid_steps,
       CASE WHEN NOT known THEN 'unknown'
            WHEN name IS NOT DISTINCT FROM valid_name AND steps_to_desk IS NOT DISTINCT FROM valid_steps THEN 'right'
            ELSE 'wrong' END AS verdict
FROM found
"""

# Finished runs with the number of other runs that began on their output path before they ended.
OUTPUT_CLASHES = """
WITH runs AS (
    SELECT DISTINCT run_id, job_name, output_path, started_at, ended_at
    FROM job_runs JOIN job_config USING (job_name))
SELECT a.run_id, a.job_name, a.output_path, a.started_at, a.ended_at, count(*) AS clashes
FROM runs a JOIN runs b ON a.output_path = b.output_path AND a.run_id <> b.run_id
     AND b.started_at >= a.started_at AND b.started_at < a.ended_at
GROUP BY ALL
"""

# One row per employee of the staff exports and the roster sheets.
MERGED_EMPLOYEES = r"""
WITH s AS (
  SELECT * FROM staff WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, source_file DESC, first_name DESC NULLS LAST,
                             second_name DESC NULLS LAST, floor DESC NULLS LAST) = 1),
l AS (
  SELECT *, CAST(id AS BIGINT) AS sheet_id FROM staff_sheets
  WHERE regexp_full_match(id, '-?(0|[1-9][0-9]*)') AND TRY_CAST(id AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY sheet_path DESC, row_number DESC) = 1)
SELECT coalesce(s.id, sheet_id) AS id,
       CASE WHEN s.id IS NOT NULL THEN concat_ws(' ', s.first_name, s.second_name)
            ELSE concat_ws(' ', nullif(l.first_name, ''), nullif(l.second_name, '')) END AS name,
       21 * CASE WHEN s.id IS NOT NULL THEN s.floor
                 WHEN regexp_full_match(l.floor, '-?[0-9]+([.]0+)?') THEN TRY_CAST(split_part(l.floor, '.', 1) AS BIGINT)
            END AS steps_to_desk,
       TRY_CAST(start_date AS TIMESTAMP) AS start_date,
       CASE lower(active) WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
       nullif(badge, '') AS badge,
       CASE WHEN sheet_id IS NULL THEN 'staff' WHEN s.id IS NULL THEN 'sheet' ELSE 'both' END AS source
FROM s FULL JOIN l ON s.id = sheet_id
"""

# Periods in which an employee's details stayed the same.
EMPLOYEE_PERIODS = """
WITH states AS (
  SELECT id, exported_at, first_name, second_name, floor, desk, dept,
         [first_name, second_name, CAST(floor AS VARCHAR), desk, dept] AS state
  FROM staff WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY source_file DESC, first_name DESC NULLS LAST,
                             second_name DESC NULLS LAST, floor DESC NULLS LAST, desk DESC NULLS LAST,
                             dept DESC NULLS LAST) = 1),
starts AS (SELECT * FROM states
           QUALIFY lag(state) OVER (PARTITION BY id ORDER BY exported_at) IS DISTINCT FROM state)
SELECT id, exported_at AS valid_from, lead(exported_at) OVER (PARTITION BY id ORDER BY exported_at) AS valid_to,
       first_name, second_name, floor, desk, dept
FROM starts
"""

# All snapshots after the current report, which differs from the latest one, was published.
SNAPSHOTS_WITH_CURRENT_REPORT = f"""
SELECT snapshot_id, published_at, id, name, steps_to_desk FROM report_snapshots
UNION ALL
SELECT (SELECT coalesce(max(snapshot_id), 0) + 1 FROM report_snapshots), (SELECT max(exported_at) FROM staff), *
FROM ({REPORT_21}) WHERE id IS NOT NULL
"""

# The reference SQL of each named query.
ORACLE_SQL: dict[str, str] = {
    "row_count": STAFF_ROW_COUNT,
    "column_mean": MEAN_STEPS_TO_DESK,
    "reconcile_tables": CHECKS_FACTOR_20_AGAINST_21,
    "snapshot_summary": SNAPSHOT_SUMMARIES,
    "snapshot_reconcile": CHECKS_AGAINST_EACH_SNAPSHOT,
    "report_row_diff": ROWS_DIFFERING_FROM_LATEST_SNAPSHOT,
    "csv_roundtrip_audit": LOSSLESS_ROUND_TRIP_COUNTS,
    "column_type_profile": COLUMN_TYPE_PROFILE,
    "job_config_check": CONFIGURATION_ISSUES,
    "seed_fanout_report": FANNED_OUT_SEED_REPORT,
    "seed_record_quarantine": UNBOUND_SEED_RECORDS,
    "demo_job_run": SEED_REPORT_21,
    "fixture_tables_write": SEED_REPORT_21,
    "seed_table": SEED_TABLE,
    "etl_job": REPORT_21,
    "report_test_job": CHECKS_AGAINST_LATEST_SNAPSHOT,
    "job_restart_plan": JOBS_TO_RESTART,
    "job_elapsed_report": ELAPSED_SECONDS_PER_RUN,
    "scan_parquet": STAFF_AS_STORED,
    "empty_to_null": SHEET_ROWS_EMPTY_AS_NULL,
    "infer_types": SHEET_ROWS_TYPED,
    "sink_csv": STAFF_AS_STORED,
    "project_columns": EMPLOYEE_COLUMNS_OF_STAFF,
    "concat_columns": DISPLAY_NAMES,
    "scale_column": SCALED_FLOORS,
    "employee_report": REPORT_21,
    "staff_stream_report": REPORT_21,
    "current_roster": LATEST_ROW_PER_EMPLOYEE,
    "custom_job_run": STEPS_BY_DEPARTMENT,
    "daily_headcount": DAILY_HEADCOUNT,
    "snapshot_history_match": PUBLISHED_ROWS_CHECKED,
    "output_clash_audit": OUTPUT_CLASHES,
    "employee_master_merge": MERGED_EMPLOYEES,
    "employee_history_build": EMPLOYEE_PERIODS,
    "snapshot_publish_job": SNAPSHOTS_WITH_CURRENT_REPORT,
}
