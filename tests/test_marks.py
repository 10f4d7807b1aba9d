import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tally.plans import marks
from tally.sources import delimited, incremental
from tests.helpers import assert_matches_sql, assert_same_rows, duckdb_frame

CASES = [
    (marks.department_average, marks.DEPARTMENT_AVERAGE_SQL),
    (marks.top_department, marks.TOP_DEPARTMENT_SQL),
    (marks.students_above_threshold, marks.STUDENTS_ABOVE_THRESHOLD_SQL),
    (marks.department_students_above_threshold, marks.DEPARTMENT_STUDENTS_ABOVE_THRESHOLD_SQL),
    (marks.partitioned_load, marks.MARKS_PARTITIONED_LOAD_SQL),
    (marks.partition_list, marks.MARKS_PARTITION_LIST_SQL),
    (marks.partition_overwrite, marks.MARKS_PARTITION_OVERWRITE_SQL),
    (marks.layout_comparison, marks.LAYOUT_COMPARISON_SQL),
    (marks.partition_append, marks.MARKS_PARTITION_APPEND_SQL),
    (marks.student_progress, marks.STUDENT_PROGRESS_SQL),
    (marks.reload_recovery, marks.MARKS_RELOAD_RECOVERY_SQL),
    (marks.file_load, marks.MARKS_FILE_LOAD_SQL),
    (marks.validation_report, marks.MARKS_VALIDATION_REPORT_SQL),
    (marks.incremental_load, marks.MARKS_INCREMENTAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_marks_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_partition_filter_reads_one_partition(spark, sf001):
    plan = marks.department_students_above_threshold(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(department" in plan
    assert "(department#" in plan and "= CSE)" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scans_read_what_the_layout_asks_for(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    report = marks.scan_comparison(spark, folder, f"{scratch}/scans")
    expected = duckdb_frame(folder, marks.SCAN_COMPARISON_SQL)
    assert_same_rows(report.select(*expected.columns), expected)
    found = {(r.query, r.layout): r for r in report.collect()}
    table = f"{scratch}/scans/marks_by_department"
    for query, folders in (("average", "*"), ("cse_above_90", "department=CSE")):
        stored = [p.stat().st_size for p in Path(table).glob(f"{folders}/*.parquet")]
        row = found[query, "partitioned"]
        assert (row.files_scanned, row.bytes_scanned) == (len(stored), sum(stored))
        assert row.seconds > 0


def test_threshold_filter_is_pushed_into_the_scan(spark, sf001):
    plan = marks.students_above_threshold(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(marks), GreaterThan(marks,90)]" in plan
    plan = marks.department_average(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<department:string,marks:int>" in plan


def test_averages_and_threshold_of_known_marks(spark):
    # Marks made up for the test: a NULL, the threshold itself, and one just above it.
    rows = [(31, "Ola", "BIO", 91, 2), (32, "Per", "BIO", None, 2), (33, "Siv", "BIO", 90, 1), (34, "Tor", "LAW", 40, 3)]
    df = spark.createDataFrame(rows, "student_id bigint, name string, department string, marks int, semester int")
    from tally.operators import marks as ops
    assert {r.department: r.avg_marks for r in ops.department_average(df).collect()} == {"BIO": 90.5, "LAW": 40.0}
    assert ops.top_department(ops.department_average(df)).first().department == "BIO"
    assert [r.student_id for r in ops.above_threshold(df, 90).collect()] == [31]


def test_progress_shuffles_marks_by_student_once(spark, sf001):
    """Copies are dropped, and semesters followed, after one shuffle by student."""
    progress = marks.student_progress(spark, sf001)
    progress.collect()
    plan = progress._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    written = [line for line in plan.splitlines() if "Exchange" in line and "ReusedExchange" not in line]
    keys = re.findall(r" Exchange hashpartitioning\((.*), \d+\)", "\n".join(written))
    assert [re.sub(r"#\d+L?", "", key) for key in keys if "student_id" in key] == ["student_id"]


def test_progress_with_copies_and_missing_values(spark):
    from tally.operators import marks as ops
    # Marks made up for the test: copies, missing values, and two different rows of one semester.
    rows = [
        (1, "Ann", "CSE", 70, 1), (1, "Ann", "CSE", 70, 1), (1, "Ann", "CSE", 70, 1),
        (1, "Ann", "CSE", None, 2), (1, "Ann", "CSE", None, 2), (1, "Ann", "CSE", 100, 3),
        (2, None, None, 40, 1), (2, None, None, 40, 1), (3, "Cy", "CSE", 80, 1),
        (4, "Di", "LAW", 50, 1), (4, "Dee", "LAW", 50, 1),
        (None, None, None, None, None), (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "student_id bigint, name string, department string, marks int, semester int")
    found = ops.student_progress(df.repartition(5)).drop("name")
    assert found.columns == ["student_id", "semester", "department", "marks", "change", "average_so_far", "place", "rivals"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, "CSE", 70, None, 70.0, 2, 2), (1, 2, "CSE", None, None, 70.0, None, 0), (1, 3, "CSE", 100, 30, 85.0, 1, 1),
        (2, 1, None, 40, None, 40.0, 1, 1), (3, 1, "CSE", 80, None, 80.0, 1, 2),
        (4, 1, "LAW", 50, None, 50.0, 1, 2), (4, 1, "LAW", 50, 0, 50.0, 1, 2),
        (None, None, None, None, None, None, None, 0),
    ], key=str)


def test_partition_values_that_are_hard_to_store(spark, scratch):
    """Empty, NULL and special department values keep their rows through every partition job."""
    # Marks made up for the test.
    rows = [(1, "a", "R/D", 95, 1), (2, "b", "", 96, 1), (3, "c", None, 97, 1), (4, "d", "CSE", 101, 1), (5, "e", "x=50%", 98, 1)]
    spark.createDataFrame(rows, "student_id bigint, name string, department string, marks int, semester int").write.parquet(
        f"{scratch}/marks.parquet"
    )
    loaded = marks.partitioned_load(spark, scratch, f"{scratch}/load")
    assert {(r.student_id, r.department) for r in loaded.collect()} == {(r[0], r[2]) for r in rows}
    listed = {r.partition: r.row_count for r in marks.partition_list(spark, scratch, f"{scratch}/list").collect()}
    names = ["R/D", "", "__HIVE_DEFAULT_PARTITION__", "CSE", "x=50%"]
    assert listed == {f"department={name}": 1 for name in names}
    # no row of CSE is valid, so the partition ends up empty
    kept = marks.partition_overwrite(spark, scratch, workspace=f"{scratch}/overwrite")
    assert {r.student_id for r in kept.collect()} == {1, 2, 3, 5}
    layouts = marks.layout_comparison(spark, scratch, f"{scratch}/layouts").collect()
    flat, partitioned = ({(r.department, r.avg_marks) for r in layouts if r.layout == x} for x in ("flat", "partitioned"))
    assert flat == partitioned
    table = f"{scratch}/load/marks_by_department"
    for value, student in (("R/D", 1), ("", 2), ("x=50%", 5)):
        found = marks.department_students_above_threshold(spark, "unused", value, table_path=table)
        assert [r.student_id for r in found.collect()] == [student]


def test_commit_log_entry_is_one_file(spark, scratch):
    """A load is logged as a whole or not at all."""
    from tally.sources import incremental
    lines = spark.range(40).selectExpr("concat('f', id) AS file_name", "id").repartition(8)
    incremental.load_new_files(spark, lines, scratch, lambda df: df, lambda df: df.limit(0))
    log = incremental.loaded_files(spark, scratch)
    assert log.count() == 40 and len(log.inputFiles()) == 1


def test_top_department_tie_and_null_group(spark):
    from tally.operators import marks as ops
    df = spark.createDataFrame(
        [("B", 80), ("A", 80), (None, 99), ("C", None)], "department string, marks int"
    )
    top = ops.top_department(ops.department_average(df)).first()
    assert top.department is None and top.avg_marks == 99
    df2 = spark.createDataFrame([("B", 80), ("A", 80), ("C", None)], "department string, marks int")
    assert ops.top_department(ops.department_average(df2)).first().department == "A"


def test_padded_and_null_partitions_round_trip(spark, scratch):
    from tally.sources.partitioned import partition_listing, read_partitioned, write_partitioned
    rows = [(1, "a", 50, 1, "CSE"), (2, "b", 60, 1, " CSE"), (3, "c", 70, 1, "cse"),
            (4, "d", 80, 1, None), (5, "e", 90, 1, "007"), (5, "e", 90, 1, "007")]
    df = spark.createDataFrame(rows, marks.PARTITIONED_SCHEMA)
    path = f"{scratch}/t"
    write_partitioned(df, path, "department")
    back = read_partitioned(spark, path, marks.PARTITIONED_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    listing = {r.partition: r.row_count for r in partition_listing(back, "department").collect()}
    assert listing == {"department=CSE": 1, "department= CSE": 1, "department=cse": 1,
                       "department=__HIVE_DEFAULT_PARTITION__": 1, "department=007": 2}
    write_partitioned(df.where("department = 'CSE'").withColumn("marks", F.lit(1)), path, "department")
    again = read_partitioned(spark, path, marks.PARTITIONED_SCHEMA)
    assert again.count() == 6
    assert again.where("department = 'CSE'").first().marks == 1


def test_line_outcomes(spark):
    # Made-up upload lines covering each validation outcome.
    lines = [
        "student_id,name,department,marks,semester", "", "1,Ann,CSE,95,3", "2,Bo,ECE",
        "3,Cy,CSE,90,1,extra", "x4,Di,CSE,1,1", "5,Ed,CSE,9O,1", "6,Fa,CSE,95.5,1",
        "7,Gi,CSE, 88,1", "8,Hu,\\N,\\N,\\N", "9,,,,", '10,"Iv",CSE,-1,2',
        "123456789012345678,Jo,CSE,999999999,8", "1234567890123456789,Ka,CSE,1,1",
    ]
    df = spark.createDataFrame([(i, "f.csv", i + 1, s) for i, s in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    c = delimited.classify(df)
    outcomes = [r.outcome for r in c.orderBy("line_id").collect()]
    assert outcomes == ["header", "blank", "valid", "field_count", "field_count", "bad_student_id",
                        "bad_number", "bad_number", "bad_number", "valid", "valid", "valid",
                        "valid", "bad_student_id"]
    typed = {r.line_id: r for r in delimited.typed_rows(c, ["line_id"]).collect()}
    assert typed[9].name == "Hu" and typed[9].marks is None and typed[9].department is None
    assert typed[10].name is None and typed[10].semester is None
    assert typed[11].name == '"Iv"' and typed[11].marks == -1
    assert typed[12].student_id == 123456789012345678 and typed[12].marks == 999999999


def test_incremental_load_survives_a_stop(spark, sf001, scratch):
    from tally.sources.tables import read_table
    lines = read_table(spark, sf001, "mark_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name") == files[0])

    def to_rows(new):
        return delimited.typed_rows(delimited.classify(new), ["line_id", "file_name"])

    def to_rejects(new):
        return delimited.rejected_lines(delimited.classify(new))

    target = f"{scratch}/inc"
    # A run that stops after writing its rows but before its commit.
    assert incremental.stage_run(spark, first, target, to_rows, to_rejects) is not None
    assert incremental.read_committed(spark, target) is None
    incremental.load_new_files(spark, first, target, to_rows, to_rejects)
    incremental.load_new_files(spark, first, target, to_rows, to_rejects)
    incremental.load_new_files(spark, lines, target, to_rows, to_rejects)
    incremental.load_new_files(spark, lines, target, to_rows, to_rejects)
    result = incremental.read_committed(spark, target)
    expected = duckdb_frame(sf001, marks.MARKS_INCREMENTAL_LOAD_SQL)
    assert_same_rows(result.select(*expected.columns), expected)
    log = incremental.loaded_files(spark, target)
    assert log.count() == len(files) and log.select("file_name").distinct().count() == len(files)
